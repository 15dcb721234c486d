"""Append-only sink for any Spark data source, such as Kafka or a data warehouse connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gaugeline.sinks.base import Sink


@dataclass(frozen=True)
class ConnectorSink(Sink):
    """Sink that writes with the given ``format`` and ``options``. The connector JAR must be on the cluster.

    Delivery is at-least-once: a job never replays a batch that it knows was delivered, but a task or
    job that fails mid-write produces duplicates on retry. ``{batch_no}`` in an option value is replaced
    with the batch number, for connectors that reject duplicate load labels.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch_no: int) -> bool:
        options = {
            key: value.replace("{batch_no}", str(batch_no))
            for key, value in self.options.items()
        }
        df.write.format(self.format).options(**options).mode("append").save()
        return True


def kafka_sink(
    bootstrap_servers: str, topic: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Create a sink that writes a job's ``messages`` output to a Kafka topic."""
    return ConnectorSink(
        "kafka",
        {
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": topic,
            **(options or {}),
        },
    )
