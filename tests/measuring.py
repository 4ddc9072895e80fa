"""Collect input, output and shuffle task metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "written": ("Output Metrics", "Records Written"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "shuffled_bytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``written`` and ``shuffled`` within the ``with`` block.

    The counter is populated only on exit. ``shuffled_bytes`` is the compressed shuffle write size.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    counts = Counter()
    conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_args = jvm.scala.Option.empty(), jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", *log_args, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty(120_000)
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield counts
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text("utf-8").split("\n"):
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                task_metrics = json.loads(line).get("Task Metrics", {})
                for name, (group, metric) in _METRICS.items():
                    counts[name] += task_metrics.get(group, {}).get(metric, 0)
