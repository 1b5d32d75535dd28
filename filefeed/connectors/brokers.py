"""Message writers for Kafka and a file-based substitute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from filefeed.sinks.tables import Table

# Kafka producer settings that downstream consumers rely on. Messages can contain entire files.
PRODUCER_DEFAULTS = {
    "acks": "all",
    "retries": "3",
    "batch.size": "16384",
    "linger.ms": "1",
    "max.request.size": "104857600",
    "buffer.memory": "33554432",
}


class KafkaBrokers:
    """At-least-once Spark Kafka writer. ``servers`` maps cluster names to bootstrap servers."""

    def __init__(
        self,
        servers: Mapping[str, str],
        producer_config: Mapping[str, str] | None = None,
    ):
        self.servers = dict(servers)
        self.producer = {**PRODUCER_DEFAULTS, **(producer_config or {})}

    def options(self, cluster: str) -> dict[str, str]:
        settings = {**self.producer, "bootstrap.servers": self.servers[cluster]}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def send(self, messages: DataFrame, cluster: str, batch_id: str) -> None:
        messages.write.format("kafka").options(**self.options(cluster)).save()


class FolderBrokers:
    """Writes each cluster's messages to a separate table, exactly once per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def send(self, messages: DataFrame, cluster: str, batch_id: str) -> None:
        self._table(cluster).append(messages, batch_id)

    def read(self, cluster: str) -> DataFrame:
        return self._table(cluster).read()

    def _table(self, cluster: str) -> Table:
        schema = "topic string, key string, value binary"
        return Table(self.spark, f"{self.folder}/{cluster}", schema)
