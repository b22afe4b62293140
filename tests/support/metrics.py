"""Capture Spark task metrics for a block of code using an event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def recorded_tasks(spark):
    """Yield a list that is populated on exit with each task's row counts, shuffle bytes and peak memory."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
        tasks.extend(
            _task(event["Task Metrics"]) for event in events if "Task Metrics" in event
        )


def _task(metrics):
    return SimpleNamespace(
        read=metrics["Input Metrics"]["Records Read"],
        shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        shuffled_bytes=metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        written=metrics["Output Metrics"]["Records Written"],
        memory=metrics["Peak Execution Memory"],
    )
