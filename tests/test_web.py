import json
from contextlib import nullcontext
from types import SimpleNamespace
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import lit

from filefeed.connectors.live_http import LiveHttpClient
from filefeed.plans import web as jobs
from filefeed.plans.attempts import SLICE_SETTING, call_unless_settled
from filefeed.queries import web
from tests.helpers import (
    Stopped,
    assert_same_rows,
    configured,
    frame,
    read_sample_rows,
    tuples,
)

REQUESTS_SCHEMA = """
    call_id bigint, method string, url string, body string, body_kind string,
    params array<struct<name: string, value: string>>
"""


def make_echo_client(failures: dict[str, int | None]) -> LiveHttpClient:
    """Build an echo client. ``failures`` maps a URL to a status code, or to None for a timeout."""

    def request(method, url, data, headers, timeout):
        if failures.get(url, 200) is None:
            raise TimeoutError("timed out")
        echo = [method, headers.get("Content-Type"), data and data.decode(), timeout]
        return SimpleNamespace(
            status_code=failures.get(url, 200), content=json.dumps(echo).encode()
        )

    return LiveHttpClient(
        tasks=2, new_session=lambda: nullcontext(SimpleNamespace(request=request))
    )


def test_http_lookup(spark, data_dir):
    online_hosts = [
        site["host"]
        for site in read_sample_rows(data_dir, "remote_sites")
        if site["online"]
    ]
    files_by_url = {
        f"http://{entry['host']}{entry['parent']}{entry['name']}": entry
        for entry in read_sample_rows(data_dir, "remote_entries")
        if entry["kind"] == "file"
    }
    expected = set()
    for request in read_sample_rows(data_dir, "http_requests"):
        if request["method"].upper() != "GET":
            continue
        pairs = [
            pair.values()
            for pair in request["params"] or []
            if None not in pair.values()
        ]
        query = "&".join(
            "=".join(quote_plus(part, "*") for part in pair) for pair in pairs
        )
        url, status, body = request["url"], None, None
        if pairs and url is not None:
            url = f"{url.partition('?')[0]}?{query.replace('~', '%7E')}"
        if any((url or "").startswith(f"http://{host}/") for host in online_hosts):
            file = files_by_url.get(url.partition("?")[0])
            status = 403 if file else 404
            if file and file["readable"] and file["content"] is not None:
                status = 200
                body = file["content"].decode(errors="replace")
        route = "success" if status == 200 else "failure"
        expected.add((request["call_id"], url, status, body, route))
    assert_same_rows(tuples(web.http_lookup(spark, data_dir)), list(expected))


def test_restart_retries_only_failed_requests(spark, run):
    rows = [
        (
            1,
            "post",
            "http://a.test/",
            "ignored",
            "form",
            [{"name": "k", "value": "a é"}],
        ),
        (2, "PUT", "http://busy.test/", "{}", "form", None),
        (3, "POST", "http://down.test/", "", None, None),
    ]
    requests_df = frame(spark, REQUESTS_SCHEMA, rows * 2)
    failing_client = make_echo_client(
        {"http://busy.test/": 503, "http://down.test/": None}
    )
    first_attempt_df = jobs.send_requests(run, failing_client, requests_df).orderBy(
        "call_id"
    )
    assert tuples(first_attempt_df, "status", "route", "error") == [
        (200, "success", None),
        (503, "failure", None),
        (None, "failure", "TimeoutError: timed out"),
    ]
    retry_df = jobs.send_requests(
        run, make_echo_client({"http://a.test/": 500}), requests_df
    )
    assert tuples(retry_df, "status") == [(200,)] * 3
    assert [
        json.loads(reply) for (reply,) in tuples(retry_df.orderBy("call_id"), "reply")
    ] == [
        ["POST", "application/x-www-form-urlencoded", "k=a+%C3%A9", [30, 180]],
        ["PUT", "application/json", "{}", [30, 180]],
        ["POST", None, None, [30, 180]],
    ]
    assert run.table("receipts").read().count() == 5


def test_restart_reprocesses_at_most_one_batch(spark, run):
    batch_sizes = []

    def process_batch(pending_df):
        batch_sizes.append(pending_df.count())
        if len(batch_sizes) == 3:
            raise Stopped
        return pending_df.withColumn("route", lit("success"))

    with configured(spark, {SLICE_SETTING: 25}), pytest.raises(Stopped):
        call_unless_settled(run, "receipts", spark.range(100), "id", process_batch)
    receipts_df = call_unless_settled(
        run, "receipts", spark.range(100), "id", process_batch
    )
    assert batch_sizes[-1] == 100 - batch_sizes[0] - batch_sizes[1] < 70
    assert sorted(tuples(receipts_df, "id")) == [(i,) for i in range(100)]


def test_retry_skips_successfully_posted_files(spark, run):
    rows = [
        (1, "http://a.test/", "a", b"x"),
        (2, "http://b.test/", "b", b""),
        (3, "u", "c", None),
    ]
    files_df = frame(
        spark, "file_id bigint, url string, filename string, content binary", rows
    )
    for unreachable_url, expected_routes in [
        ("http://b.test/", ["success", "comms.failure", "not.found"]),
        ("http://a.test/", ["success", "success", "not.found"]),
    ]:
        receipts_df = jobs.post_files(
            run, make_echo_client({unreachable_url: None}), files_df
        )
        assert [
            route for _, route in sorted(tuples(receipts_df, "file_id", "route"))
        ] == expected_routes


def test_malformed_urls_fail_rows_without_failing_job(spark, run):
    rows = [
        (n, "GET", url)
        for n, url in enumerate(["", "no-scheme", "http://", "http://[", None])
    ]
    responses_df = jobs.fetch_urls(
        run, LiveHttpClient(tasks=1), frame(spark, REQUESTS_SCHEMA, rows)
    )
    assert tuples(responses_df, "status", "route") == [(None, "failure")] * 5
