"""Running triggered streams: process what is available, stop, report."""

from __future__ import annotations

import json
import threading
import time
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryListener

# How long a run waits for the reports of its last batches after it ended.
REPORT_SECONDS = 60

# Streams read many small files. Opening one takes about as long as reading this many bytes of
# it; Spark assumes 4 MB, by which a task would take about 30 files, however small they are.
FILE_OPEN_COST, FILE_OPEN_BYTES = "spark.sql.files.openCostInBytes", 256 << 10


@dataclass
class BatchProgress:
    """What one micro-batch did, from the query's progress report."""

    batch_id: int
    input_rows: int
    dropped_by_watermark: int
    state_rows: int | None
    watermark: str | None
    duration_ms: int | None
    observed: dict


@dataclass
class RunReport:
    """What one triggered run of a stream did, summed over its micro-batches, and each batch."""

    name: str
    batches: int = 0
    input_rows: int = 0
    dropped_by_watermark: int = 0
    state_rows: int | None = None
    observed: dict = field(default_factory=dict)
    seconds: float = 0.0
    progress: list[BatchProgress] = field(default_factory=list)

    def add(self, progress: dict) -> None:
        """Count in the progress report of one micro-batch."""
        rows = progress.get("numInputRows") or 0
        operators = progress.get("stateOperators") or []
        batch = BatchProgress(
            batch_id=progress["batchId"],
            input_rows=rows,
            dropped_by_watermark=sum(op.get("numRowsDroppedByWatermark") or 0 for op in operators),
            # Of deduplication in two steps, the second holds each key once.
            state_rows=min((op.get("numRowsTotal") or 0 for op in operators), default=None),
            watermark=(progress.get("eventTime") or {}).get("watermark"),
            duration_ms=(progress.get("durationMs") or {}).get("triggerExecution"),
            observed=progress.get("observedMetrics") or {},
        )
        self.progress.append(batch)
        self.batches += rows > 0
        self.input_rows += rows
        self.dropped_by_watermark += batch.dropped_by_watermark
        if batch.state_rows is not None:
            self.state_rows = batch.state_rows
        for name, values in batch.observed.items():
            sums = self.observed.setdefault(name, {})
            for k, v in values.items():
                sums[k] = sums.get(k, 0) + (v or 0)


class _Reports(StreamingQueryListener):
    """Keeps every progress report while queries run; a query itself keeps only its latest ones."""

    def __init__(self) -> None:
        self.progress: dict[str, list[dict]] = {}
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.progress.setdefault(str(event.progress.runId), []).append(json.loads(event.progress.json))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def of(self, run_id: str) -> list[dict]:
        """All reports of a run that has ended: its end is announced after the last of them."""
        with self._change:
            if not self._change.wait_for(lambda: run_id in self._ended, REPORT_SECONDS):
                raise RuntimeError("the end of the stream was not announced, so its report may lack batches")
        return self.progress.get(run_id, [])


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> RunReport:
    """Start `writer` with `availableNow`, wait until everything available is processed, report every batch.

    The checkpoint records which input was processed and the watermark and
    deduplication state, so the next run resumes exactly after this one.
    Raises if the report of a batch is missing.
    """
    spark, reports = SparkSession.active(), _Reports()
    streams, before = spark.streams, spark.conf.get(FILE_OPEN_COST)
    streams.addListener(reports)
    spark.conf.set(FILE_OPEN_COST, FILE_OPEN_BYTES)
    try:
        started = time.perf_counter()
        query = writer.trigger(availableNow=True).option("checkpointLocation", checkpoint).queryName(name).start()
        query.awaitTermination()
        report = RunReport(name, seconds=round(time.perf_counter() - started, 3))
        for progress in reports.of(str(query.runId)):
            report.add(progress)
    finally:
        spark.conf.set(FILE_OPEN_COST, before)
        streams.removeListener(reports)
    ids = {b.batch_id for b in report.progress}
    if ids and len(ids) != max(ids) - min(ids) + 1:
        raise RuntimeError(f"the report of stream {name} lacks batches between {min(ids)} and {max(ids)}")
    return report
