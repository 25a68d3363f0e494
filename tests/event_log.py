"""Record the Spark event log for part of a test run, regardless of how the session was created."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    def __init__(self, spark: SparkSession, folder: Path):
        self._spark, self._folder = spark, folder

    @contextmanager
    def recording(self) -> Iterator[None]:
        jvm, sc = self._spark._jvm, self._spark._jsc.sc()
        conf = sc.getConf()
        for feature in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{feature}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(self._folder.as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()

    def text(self) -> str:
        return (self._folder / "events").read_text()

    def events(self, *event_types: str) -> Iterator[dict]:
        with (self._folder / "events").open() as lines:
            yield from (
                json.loads(line)
                for line in lines
                if any(t in line[:90] for t in event_types)
            )

    def per_task(self, metric_group: str, metric_name: str) -> dict[int, list[int]]:
        """Return each task's value for the given metric, grouped by stage id."""
        metrics_by_stage = defaultdict(list)
        for event in self.events("TaskEnd"):
            if "Task Metrics" in event:
                metrics_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"][metric_group][metric_name]
                )
        return metrics_by_stage

    def rows_read(self) -> int:
        return sum(map(sum, self.per_task("Input Metrics", "Records Read").values()))
