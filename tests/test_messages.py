import pytest

from filefeed.connectors.brokers import FolderBrokers, KafkaBrokers
from filefeed.plans import messages
from filefeed.routes import failed
from tests.helpers import at, frame, tuples

NOW = at("2024-03-02 01:30")
FILES_SCHEMA = """
    feed string, filename string, content binary, absolute_path string, size bigint,
    arrived_at timestamp
"""


@pytest.fixture
def feeds(spark):
    rows = [("reports", "obs", "1"), ("images", "img", None)]
    return frame(spark, "feed string, topic string, structured string", rows)


@pytest.fixture
def files(spark):
    rows = [
        (feed, name, content, f"/in/{feed}/", 1, NOW)
        for feed in ("reports", "images")
        for name in ("a2024030100", "a-CCA")
        for content in (b"x", None)
    ]
    return frame(spark, FILES_SCHEMA, rows)


def test_messages_are_routed_to_cluster_and_topic_without_duplicates(
    spark, run, files, feeds
):
    brokers = FolderBrokers(spark, run.path("brokers"))
    for _ in range(2):
        outbox_df = messages.announce_files(run, files, feeds, brokers, NOW, "fixes")
    main_messages = sorted(tuples(brokers.read("main"), "topic", "value"))
    assert main_messages == [
        ("fixes", b"x"),
        ("img", None),
        ("img", None),
        ("obs", b"x"),
    ]
    assert tuples(brokers.read("second"), "topic", "value") == [("fixes", b"x")]
    failures = tuples(failed(outbox_df), "route", "error")
    assert failures == [("not.found", "the file could not be read")] * 3
    assert ("main", "img", 2) in tuples(run.table("announcements_counts").read())


def test_two_jobs_can_share_brokers(spark, run, files, feeds):
    brokers = FolderBrokers(spark, run.path("brokers"))
    for job in ("one", "another"):
        messages.announce_files(run.step(job), files, feeds, brokers, NOW)
    assert brokers.read("second").count() == 2


def test_send_error_fails_job(run, files, feeds):
    class UnreachableBrokers:
        def send(self, *_):
            raise ConnectionError("no broker answers")

    with pytest.raises(ConnectionError):
        messages.announce_files(run, files, feeds, UnreachableBrokers(), NOW)
    assert not run.has("announcements_counts")


def test_monitoring_system_topic_and_time_shift_are_configurable(
    spark, run, files, feeds
):
    brokers = FolderBrokers(spark, run.path("brokers"))
    options = {"system": "north", "monitor_topic": "status", "shift_hours": 0}
    records_df = messages.report_to_monitoring(
        run, files, feeds, brokers, NOW, **options
    )
    assert set(tuples(records_df, "data_time")) == {("2024-03-01 00:00:00.000",), ("",)}
    sent = tuples(brokers.read("main"))
    assert {(topic, key) for topic, key, _ in sent} == {
        ("status", "obs"),
        ("status", "img"),
    }
    assert len(sent) == 8 and all(b'"SYSTEM":"north"' in value for _, _, value in sent)


def test_kafka_producers_require_acks_from_all_replicas():
    options = KafkaBrokers({"main": "broker.test:9092"}, {"linger.ms": "20"}).options(
        "main"
    )
    assert options.items() >= {
        ("kafka.bootstrap.servers", "broker.test:9092"),
        ("kafka.acks", "all"),
        ("kafka.retries", "3"),
        ("kafka.max.request.size", "104857600"),
        ("kafka.linger.ms", "20"),
    }


def test_messages_with_malformed_keys_are_quarantined_intact(spark, run):
    # The truncated key is synthetic test data.
    rows = [(1, '{"FileName": "a"}', b"x"), (2, '{"FileName": "b', b"y")] * 2
    consumed_df = frame(
        spark, "message_id bigint, msg_key string, msg_value binary", rows
    )
    stored_df = messages.store_parsed_messages(run, consumed_df)
    assert tuples(failed(stored_df), *consumed_df.columns) == [rows[1]]
