"""Helpers for capturing a job's input row count, shuffle bytes and physical plan operators, such as sorts."""

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import gift

N_BULK_ROWS = 2000


def bulky_gift(record_id: int, **fields: object) -> dict:
    """Build a record with a unique contributor and a random recipient name of :data:`N_BULK_ROWS` bytes.

    The name is random so that shuffle compression cannot shrink it.
    """
    recipient_name = random.Random(record_id).randbytes(N_BULK_ROWS // 2).hex()
    return (
        gift(
            record_id,
            contributor_name=f"Giver {record_id}",
            recipient_name=recipient_name,
        )
        | fields
    )


@dataclass
class Workload:
    rows_read: int = 0
    shuffled_bytes: int = 0
    steps: set[str] = field(default_factory=set)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Workload]:
    """Write a Spark event log to ``folder`` while the block runs, then populate the yielded workload from it."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    workload = Workload()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield workload
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            workload.rows_read += metrics["Input Metrics"]["Records Read"]
            workload.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
        stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while stack:
            workload.steps.add((node := stack.pop())["nodeName"])
            stack += node["children"]
