"""Test remote jobs using the real FTP client with fake connections backed by local directories."""

import uuid
import zlib
from collections import Counter, defaultdict
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import concat

from filefeed.connectors.ftp_listing import parse_facts, parse_ls
from filefeed.connectors.live_ftp import FtpSiteClient
from filefeed.connectors.live_http import LiveHttpClient
from filefeed.connectors.snapshot import SnapshotSiteClient
from filefeed.plans import remote, remote_completion, remote_upload
from filefeed.plans.forwarding import forward_files
from filefeed.queries import remote as queries
from filefeed.queries.common import read_table
from filefeed.routes import succeeded
from filefeed.sources.remote import ListOptions, list_remote_files
from filefeed.spool import Spool
from tests import fake_ftp
from tests.helpers import (
    Stopped,
    assert_same_rows,
    at,
    read_tree,
    frame,
    run_sql,
    read_sample_rows,
    stop_before_storing,
    tuples,
    write_tree,
)

cloudpickle.register_pickle_by_value(fake_ftp)

DAY = at("2020-02-29")
SITES_SCHEMA = "host string, port int, login string, home_dir string, online boolean"
REQUESTS_SCHEMA = """
    request_id bigint, host string, port int, login string, remote_file string, completion string,
    move_to string, requested_at timestamp
"""
ENTRIES_SCHEMA = """
    entry_id bigint, host string, parent string, name string, kind string, readable boolean,
    link_target string, size bigint, mtime timestamp, owner_name string, group_name string,
    permissions string
"""


@pytest.fixture
def hosts(tmp_path):
    names = [
        "a b.txt",
        ".dot",
        "sub/c.bin",
        "sub/deep/d.txt",
        ".hid/e.txt",
        "locked/f.txt",
    ]
    files = {f"new.test/home/{name}": name.encode() for name in names}
    files |= {"new.test/away/g.txt": b"g", "old.test/home/sub/h.txt": b"h"}
    root = write_tree(tmp_path / "hosts", files, DAY)
    (root / "new.test/home/out").symlink_to(root / "new.test/away")
    (root / "new.test/away/back").symlink_to(root / "new.test/home")
    return root


@pytest.fixture
def client(hosts) -> FtpSiteClient:
    return FtpSiteClient(
        fake_ftp.password, 2, new_connection=partial(fake_ftp.FakeFtp, str(hosts))
    )


@pytest.fixture
def sites(spark):
    online_by_host = {
        "new.test": True,
        "old.test": True,
        "gone.test": True,
        "paused.test": False,
    }
    return frame(
        spark,
        SITES_SCHEMA,
        [
            (host, 21, "relay", "/home/", is_online)
            for host, is_online in online_by_host.items()
        ],
    )


def make_requests_df(spark, *request_specs: dict):
    defaults = {"host": "new.test", "port": 21, "login": "relay", "requested_at": DAY}
    rows = [
        defaults | spec | {"request_id": request_id}
        for request_id, spec in enumerate(request_specs)
    ]
    return frame(spark, REQUESTS_SCHEMA, rows)


def test_listing_skips_inaccessible_folders_and_reports_unreachable_sites(
    run, client, sites
):
    listing_df = remote.list_sites(run, client, sites, batch_size=2)
    assert sorted(tuples(listing_df, "host", "remote_path", "depth", "batch_no")) == [
        ("new.test", "/home/a b.txt", 0, 1),
        ("new.test", "/home/sub/c.bin", 1, 1),
        ("new.test", "/home/sub/deep/d.txt", 2, 2),
        ("old.test", "/home/sub/h.txt", 1, 1),
    ]
    assert set(tuples(listing_df, "mtime", "owner_name")) == {(DAY, "ann")}
    unreachable_df = run.table("site_status").read().filter("error IS NOT NULL")
    assert sorted(tuples(unreachable_df, "host")) == [("gone.test",), ("paused.test",)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (ListOptions(recurse=False, ignore_dotted=False), [".dot", "a b.txt"]),
        (ListOptions(follow_links=True), ["a b.txt", "c.bin", "d.txt", "g.txt"]),
        (ListOptions(file_regex=r"[a-c].*", path_regex="sub/deep"), ["a b.txt"]),
        (ListOptions(depth_limit=2), ["a b.txt", "c.bin"]),
    ],
)
def test_listing_options(client, sites, options, expected):
    listing_df = list_remote_files(client, sites.filter("host = 'new.test'"), options)
    assert sorted(name for (name,) in tuples(listing_df, "filename")) == expected


def test_listing_follows_symlinks_to_folders_beyond_depth_limit(spark, sites):
    nested_folders = ["/home/" + "d/" * depth for depth in range(7)]
    rows = [(0, "new.test", folder, "d", "dir", True) for folder in nested_folders]
    rows += [
        (0, "new.test", folder, str(n), "file", True)
        for n, folder in enumerate(nested_folders)
    ]
    rows += [(0, "new.test", "/home/", "jump", "link", True, nested_folders[4][:-1])]
    snapshot_client = SnapshotSiteClient(sites, frame(spark, ENTRIES_SCHEMA, rows))
    listing_df = list_remote_files(
        snapshot_client, sites, ListOptions(follow_links=True, depth_limit=3)
    )
    assert dict(tuples(listing_df, "filename", "depth")) == {
        "0": 0,
        "1": 1,
        "2": 2,
        "4": 1,
        "5": 2,
    }


def test_fetch_routes_by_outcome_and_restart_retries_only_comms_failures(
    spark, run, client, sites, hosts
):
    cases = [
        ({"remote_file": "flaky"}, "comms.failure"),
        ({"remote_file": "sub/c.bin"}, "success"),
        ({"remote_file": "/away/g.txt"}, "success"),
        ({"remote_file": "missing"}, "not.found"),
        ({"remote_file": None}, "not.found"),
        ({"remote_file": "locked/f.txt"}, "permission.denied"),
        ({"remote_file": "sub/c.bin", "login": "stranger"}, "comms.failure"),
        ({"remote_file": "sub/c.bin", "port": None}, "comms.failure"),
        ({"remote_file": "x", "host": "gone.test"}, "comms.failure"),
    ]
    requests_df = make_requests_df(spark, *(spec for spec, _ in cases))
    records_df = remote.fetch_requested(run, client, requests_df, sites)
    assert tuples(records_df.orderBy("request_id"), "route") == [
        (route,) for _, route in cases
    ]

    write_tree(
        hosts, {"gone.test/home/x": b"back", "new.test/away/g.txt": b"changed"}, DAY
    )
    records_df = remote.fetch_requested(run, client, requests_df, sites)
    assert records_df.count() == len(cases)
    assert sorted(tuples(succeeded(records_df), "content")) == [
        (b"back",),
        (b"g",),
        (b"sub/c.bin",),
    ]


def test_completion_records_only_changes_confirmed_by_server(
    spark, run, client, sites, hosts
):
    listed_paths = [("/home/", "a b.txt"), ("/home/sub/", "c.bin")]
    listed_paths += [("/home/", ".dot"), ("/away/", "g.txt")]
    rows = [
        (entry_id, "new.test", *path, "file")
        for entry_id, path in enumerate(listed_paths)
    ]
    entries_df = frame(spark, ENTRIES_SCHEMA, rows)
    requests_df = make_requests_df(
        spark,
        {"remote_file": "a b.txt", "completion": "Move", "move_to": "done\\today"},
        {"remote_file": "sub/c.bin", "completion": "move", "move_to": "locked"},
        {"remote_file": ".dot", "completion": "delete"},
        {"remote_file": "/away/g.txt"},
    )
    fetched_df = remote.fetch_requested(run, client, requests_df, sites)
    for _ in range(2):
        completions_df = remote_completion.complete_sources(
            run, client, fetched_df, entries_df
        )
        assert tuples(completions_df.orderBy("entry_id"), "action", "final_path") == [
            ("moved", "/home/done/today/a b.txt"),
            ("blocked", "/home/sub/c.bin"),
            ("blocked", "/home/.dot"),
            ("kept", "/away/g.txt"),
        ]
    assert {"done/today/a b.txt", "sub/c.bin", ".dot"} <= set(
        read_tree(hosts / "new.test/home")
    )
    final_listing = dict(
        tuples(run.table("listing").read(), concat("parent", "name"), "kind")
    )
    assert final_listing == {
        "/home/done": "dir",
        "/home/done/today": "dir",
        "/home/done/today/a b.txt": "file",
        "/home/sub/c.bin": "file",
        "/home/.dot": "file",
        "/away/g.txt": "file",
    }


def test_source_files_are_removed_only_if_posted_and_unchanged(
    spark, run, client, sites, hosts
):
    large_payload = bytes(range(256)) * 40
    write_tree(hosts, {"new.test/home/large": large_payload}, DAY)
    request_specs = [
        {"remote_file": name, "completion": "delete"}
        for name in ("large", "/home/large", ".dot")
    ]
    request_specs += [
        {"remote_file": "a b.txt", "completion": "move", "move_to": "done"},
        {"remote_file": "no"},
    ]
    client = replace(
        client, remove=fake_ftp.FakeFtp.delete, spool=Spool(run.path("spool"), 100)
    )
    posts_dir = hosts.parent / "posts"
    posts_dir.mkdir()

    def fake_request(method, url, data, headers, timeout):
        body = data if isinstance(data, bytes) else b"".join(data)
        (posts_dir / uuid.uuid4().hex).write_bytes(body)
        return SimpleNamespace(
            status_code=200 if len(body) == len(data) else 400, content=b""
        )

    def run_forwarding():
        http_client = LiveHttpClient(
            tasks=2,
            new_session=lambda: nullcontext(SimpleNamespace(request=fake_request)),
        )
        return forward_files(
            run,
            client,
            http_client,
            "http://e.test/",
            make_requests_df(spark, *request_specs),
            sites,
        )

    with pytest.raises(Stopped), stop_before_storing("plan"):
        run_forwarding()
    write_tree(hosts, {"new.test/home/.dot": b"sent again"}, DAY)
    (summary,) = (
        run_forwarding().filter("host = 'new.test'").drop("host", "crc_sum").collect()
    )
    assert tuple(summary) == (5, 4, 1, 0, 0, 3, len(large_payload) + 11, 0, 1, 1, 1)
    remaining_files = set(read_tree(hosts / "new.test/home"))
    assert {".dot", "done/a b.txt"} <= remaining_files and not {
        "large",
        "a b.txt",
    } & remaining_files
    bodies = read_tree(posts_dir).values()
    assert sorted(b"\r\n\r\n%b\r\n--" % large_payload in body for body in bodies) == [
        False,
        False,
        True,
    ]


def test_forwarding_summary_reconciles_with_fetches_and_completions(spark, data_dir):
    entries_by_id = {
        row["entry_id"]: row for row in read_sample_rows(data_dir, "remote_entries")
    }
    host_by_request_id = {
        row["request_id"]: row["host"]
        for row in read_sample_rows(data_dir, "fetch_requests")
    }
    counts = defaultdict(Counter)
    for row in run_sql(queries.FTP_FETCH_SQL, data_dir).to_pylist():
        counts[host_by_request_id[row["request_id"]]].update(["requests", row["route"]])
    for row in run_sql(queries.COMPLETE_SOURCES_SQL, data_dir).to_pylist():
        host, content = (
            entries_by_id[row["entry_id"]][name] for name in ("host", "content")
        )
        counts[host].update(
            ["files", row["action"]], size=len(content), crc=zlib.crc32(content)
        )
    metric_names = "requests success not.found permission.denied comms.failure files size crc".split()
    metric_names += ["kept", "moved", "deleted", "blocked"]
    expected = [
        (site["host"], *(counts[site["host"]][name] for name in metric_names))
        for site in read_sample_rows(data_dir, "remote_sites")
    ]
    assert_same_rows(tuples(queries.forward_remote_files(spark, data_dir)), expected)


def test_changed_file_is_mirrored_again(spark, run, client, sites, hosts, data_dir):
    local_files_df = read_table(spark, data_dir, "feed_files").limit(0)
    for run_name, content in [("first", b"old"), ("second", b"changed")]:
        write_tree(hosts, {"new.test/home/m": content}, DAY)
        entry = (1, "new.test", "/home/", "m", "file", True, None, len(content), DAY)
        entries_df = frame(spark, ENTRIES_SCHEMA, [entry])
        records_df = remote.mirror_sites(
            replace(run, name=run_name), client, entries_df, local_files_df, sites
        )
        assert tuples(records_df, "content") == [(content,)]


def test_uploads_are_renamed_into_place_and_metadata_errors_only_warn(
    spark, run, client, sites, hosts
):
    uploads = [
        ("new", "fresh", "r"),
        ("new", "fresh", "r"),
        ("old", "sub", "r"),
        ("new", "sub", "deep"),
        ("new", "locked", "r"),
    ]
    files_df = frame(
        spark,
        """file_id bigint, feed string, target_dir string, filename string, content binary,
        set_permissions string, mtime timestamp, arrived_at timestamp""",
        [(n, *upload, b"%d" % n, "640", DAY, DAY) for n, upload in enumerate(uploads)],
    )
    settings = [("new", "new.test", True), ("old", "old.test", False)]
    feeds_df = frame(
        spark, "feed string, upload_host string, create_dirs boolean", settings
    )
    initial_files = read_tree(hosts)
    receipts_df = remote_upload.upload_feed_files(
        run, client, files_df, feeds_df, sites
    ).orderBy("file_id")
    assert tuples(receipts_df, "outcome", "survives", "warning") == [
        ("uploaded", False, None),
        ("uploaded", True, None),
        ("uploaded", True, "500 Unknown command; 500 Unknown command"),
        ("upload_failed", False, None),
        ("no_folder", False, None),
    ]
    assert read_tree(hosts) == initial_files | {
        "new.test/home/fresh/r": b"1",
        "old.test/home/sub/r": b"2",
    }
    file_stat = (hosts / "new.test/home/fresh/r").stat()
    assert (file_stat.st_mtime, file_stat.st_mode & 0o777) == (DAY.timestamp(), 0o640)


def test_text_mode_converts_line_endings_on_upload_and_fetch(spark, client, hosts):
    text_client = replace(client, binary=False, temp_name=None)
    upload_df = frame(
        spark,
        """host string, port int, login string, remote_path string, content binary,
        mtime timestamp, mode int""",
        [("new.test", 21, "relay", "/home/lines", b"a\nb\n")],
    )
    assert tuples(text_client.upload(upload_df), "error", "warning") == [(None, None)]
    assert (hosts / "new.test/home/lines").read_bytes() == b"a\r\nb\r\n"
    assert tuples(text_client.fetch(upload_df), "content") == [(b"a\nb\n",)]


def test_parses_ls_and_mlsd_lines():
    now = at("2024-03-02")
    link_entry = parse_ls("lrwxrwxrwx    1 0  0   4 Dec 31 23:59 my link -> /a b", now)
    assert link_entry[:4] == ("my link", "link", 4, at("2023-12-31 23:59"))
    file_entry = parse_ls("-rw-r--r--+ 1 ann staff 12 Feb 29 08:00  spaced ", now)
    assert file_entry == (
        " spaced ",
        "file",
        12,
        at("2024-02-29 08:00"),
        "ann",
        "staff",
        "rw-r--r--",
    )
    mlsd_entry = parse_facts(
        "Type=file;Size=3;Modify=20240229080000.5;UNIX.mode=0640; a; b=c"
    )
    assert mlsd_entry == (
        "a; b=c",
        "file",
        3,
        at("2024-02-29 08:00"),
        None,
        None,
        "rw-r-----",
    )
    assert parse_facts("type=pdir; ..") is None and parse_ls("total 8") is None
