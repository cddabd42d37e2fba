"""Collect input, shuffle and output row counts for Spark tasks from the event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class RowMetrics:
    """Row counts summed over all tasks. `read` excludes skipped Parquet row groups."""

    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def measured_work(spark: SparkSession, scratch: Path) -> Iterator[RowMetrics]:
    """Yield row metrics for all jobs run inside the `with` block. The counts are populated when the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    metrics = RowMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "work").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.written += task_metrics["Output Metrics"]["Records Written"]
