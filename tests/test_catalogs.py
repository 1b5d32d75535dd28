import pytest

from filefeed.plans.catalogs import update_catalog, update_current_reports
from tests.helpers import Stopped, at, frame, stop_before_storing, tuples

DAYS = [at(f"2024-01-0{day} 12:00") for day in (1, 2, 3)]


def test_catalog_merge_is_order_independent_idempotent_and_atomic(spark, run):
    listings = frame(
        spark,
        """feed string, path string, filename string, poller string, polled_at timestamp,
        size bigint, mtime timestamp""",
        [("f", "/", "a", "p", day, size, day) for day, size in zip(DAYS, [1, 2, None])],
    )
    path = run.path("catalog")
    columns = ["first_seen", "last_seen", "sightings", "size", "mtime"]
    catalog = update_catalog(listings.filter("day(polled_at) = 2"), path)
    with pytest.raises(Stopped), stop_before_storing("catalog"):
        update_catalog(listings, path)
    assert tuples(catalog.read(), *columns) == [(DAYS[1], DAYS[1], 1, 2, DAYS[1])]
    for _ in range(2):
        update_catalog(listings, path)
        assert tuples(catalog.read(), *columns) == [(DAYS[0], DAYS[2], 3, 2, DAYS[1])]
    assert catalog.loads() == ["2024-01-02", "2024-01-01", "2024-01-03"]


def test_late_arriving_original_does_not_overwrite_correction(spark, run):
    files = frame(
        spark,
        "file_id bigint, feed string, filename string, content binary, arrived_at timestamp",
        [
            (file_id, "f", f"Z_T_I_S_20240101000000{tag}", b"", DAYS[file_id])
            for file_id, tag in enumerate(["-ccb", "-CCA", ""])
        ],
    )
    for batch in (files.filter("file_id = 1"), files, files):
        reports = update_current_reports(batch, run.path("reports"))
    rows = tuples(reports.read(), "file_id", "tag", "versions", "has_original")
    assert rows == [(0, "CCB", 3, True)]


def test_incremental_loads_match_full_day_load(spark, run):
    files = frame(
        spark,
        "file_id bigint, feed string, filename string, content binary, arrived_at timestamp",
        [
            (0, "f", "Z_T_I_S_20240101000000", b"", at("2024-01-01 01:00")),
            (1, "f", "Z_T_I_S_20240101000000-CCA", b"", at("2024-01-01 09:00")),
        ],
    )
    for batch in (files.filter("file_id = 0"), files.filter("file_id = 1"), files):
        reports = update_current_reports(batch, run.path("reports"))
    assert tuples(reports.read(), "tag", "versions", "has_original") == [
        ("CCA", 2, True)
    ]
    assert reports.loads() == ["2024-01-01", "2024-01-01.1"]
