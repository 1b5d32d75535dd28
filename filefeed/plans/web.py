"""HTTP jobs that run on any ``HttpClient``. Request errors are recorded per row and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    when,
)

from filefeed import payloads
from filefeed.connectors.clients import HttpClient
from filefeed.functions import web
from filefeed.functions.columns import first_matching_label, regexp_full_match
from filefeed.plans.attempts import call_unless_settled
from filefeed.routes import COMMS_FAILURE, FAILURE, NOT_FOUND, SUCCESS
from filefeed.sinks.tables import Run


def _is_method(pattern: str) -> Column:
    return regexp_full_match("method", f"(?i){pattern}")


def _is_success_status() -> Column:
    return col("status").between(200, 299)


def fetch_urls(run: Run, client: HttpClient, requests: DataFrame) -> DataFrame:
    """Return ``request_url``, ``status``, text ``body`` and ``route`` for each distinct GET request.

    URLs are deduplicated so each is fetched once. Responses are stored in the ``replies`` table.
    """
    get_requests = (
        requests.filter(_is_method("GET"))
        .select("call_id", web.with_query_params("url", "params").alias("url"))
        .distinct()
    )
    responses = run.store(
        "replies", client.get(get_requests.select("url").dropna().distinct())
    )
    return get_requests.join(responses, "url", "left").select(
        "call_id",
        col("url").alias("request_url"),
        "status",
        when(_is_success_status(), web.utf8_text("reply")).alias("body"),
        when(_is_success_status(), SUCCESS).otherwise(FAILURE).alias("route"),
    )


def send_requests(run: Run, client: HttpClient, requests: DataFrame) -> DataFrame:
    """Send each POST and PUT that has not succeeded yet, and return the stored ``receipts``.

    A POST whose ``body_kind`` is ``form`` sends its form-encoded ``params``; any other request sends
    its ``body`` as JSON. A request with no payload is sent without a body.
    """
    is_form = _is_method("POST") & (col("body_kind") == "form")
    body_text = when(is_form, web.encode_form("params")).otherwise(
        nullif("body", lit(""))
    )
    content_type = when(is_form, web.FORM_CONTENT_TYPE).otherwise(web.JSON_CONTENT_TYPE)
    prepared_requests = (
        requests.filter(_is_method("POST|PUT"))
        .withColumn("text", body_text)
        .select(
            "call_id",
            when(_is_method("POST"), "POST").otherwise("PUT").alias("method"),
            "url",
            when(isnotnull("text"), content_type).alias("content_type"),
            "text",
        )
    )

    def send_pending(pending: DataFrame) -> DataFrame:
        responses = client.send(
            pending.withColumn("entity", col("text").cast("binary"))
        )
        return responses.withColumn(
            "route", when(_is_success_status(), SUCCESS).otherwise(FAILURE)
        )

    return call_unless_settled(
        run, "receipts", prepared_requests.distinct(), "call_id", send_pending
    )


def post_files(
    run: Run, client: HttpClient, files: DataFrame, field_name: str = "files"
) -> DataFrame:
    """POST each file not yet uploaded to its ``url``, as one multipart form request per file.

    Returns the stored ``receipts``. Files without content are routed to ``not.found``, and requests
    that get no response to ``comms.failure``.
    """

    def post_pending(pending: DataFrame) -> DataFrame:
        # A file cannot contain its own SHA-256 digest, so the digest is a safe multipart boundary.
        readable = pending.filter(payloads.is_present(pending))
        body = web.build_multipart_body(
            field_name, "filename", coalesce("content", lit(b"")), "boundary"
        )
        file_end_offset = octet_length("entity") - web.multipart_tail_length("boundary")
        uploads = (
            readable.withColumn("boundary", payloads.sha256(pending))
            .withColumns(
                {
                    "method": lit("POST"),
                    "content_type": concat(lit(web.MULTIPART_CONTENT_TYPE), "boundary"),
                    "entity": body,
                }
            )
            .withColumn("spilled_at", file_end_offset)
            .drop("content")
        )
        route = first_matching_label(
            {SUCCESS: _is_success_status(), COMMS_FAILURE: isnull("status")}, FAILURE
        )
        responses = client.send(uploads).select(
            "file_id", "url", "status", "reply", "error", route.alias("route")
        )
        unreadable = pending.filter(~payloads.is_present(pending)).select(
            "file_id",
            "url",
            lit("the file could not be read").alias("error"),
            lit(NOT_FOUND).alias("route"),
        )
        return responses.unionByName(unreadable, allowMissingColumns=True)

    upload_inputs = files.select(
        "file_id", "url", "filename", *payloads.get_payload_columns(files)
    )
    return call_unless_settled(run, "receipts", upload_inputs, "file_id", post_pending)
