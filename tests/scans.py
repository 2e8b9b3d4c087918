"""Count the rows Spark actually reads from a path, using its event log."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


class ScanMetrics:
    """Output row counts of the file scans in a ``watching_scans`` block, keyed by scan location."""

    def __init__(self):
        self.by_location = Counter()

    def rows_from(self, pattern):
        return sum(
            row_count
            for location, row_count in self.by_location.items()
            if re.search(pattern, location)
        )


@contextmanager
def watching_scans(spark, folder):
    """Write an event log to ``folder`` while the block runs. The yielded ``ScanMetrics`` is populated on exit."""
    Path(folder).mkdir(parents=True)
    context = spark.sparkContext._jsc.sc()
    scan_metrics = ScanMetrics()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "scans",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(Path(folder).as_uri()),
        log_conf,
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield scan_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, Path(folder, "scans").read_bytes().splitlines()))
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    locations = dict(pair for plan in plans for pair in _iter_row_count_metrics(plan))
    for event in events:
        for accumulator in (
            event["Task Info"]["Accumulables"]
            if event["Event"] == "SparkListenerTaskEnd"
            else ()
        ):
            if accumulator["ID"] in locations:
                scan_metrics.by_location[locations[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


def _iter_row_count_metrics(node):
    for metric in node["metrics"] if "Location" in node["metadata"] else ():
        if metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _iter_row_count_metrics(child)
