"""Triggered updates of the whole flow, and full rebuilds of the derived layers.

Folder layout under one storage root:

    bronze/data/batch-*/      raw rows, one folder per ingestion micro-batch
    bronze/_schema/           stored Bronze columns (only grows)
    bronze/_checkpoint/       which landed files were ingested
    _about/<table>/           what each table is for
    derived/_commits          which generation of derived layers is current
    derived/<generation>/     silver/, history/, positions/, one checkpoint per stream, and
                              gold_truck_current/, the current-positions view, one version per refresh

An update runs four `availableNow` streams in turn, each resuming from its
own checkpoint: landed files to Bronze, Bronze to Silver (typed, validated,
deduplicated under the watermark), Silver to the enriched history (joined to
the dimension as read for this update), and Silver to the latest position per
truck (streaming aggregate state). It then refreshes the view by joining the
latest positions to the dimension as it is now, but only when the positions
or the dimension changed, so an update with nothing new changes no table.

A rebuild creates a new generation: new Silver, history and positions
folders and new checkpoints, filled by replaying all of Bronze as one
micro-batch (no row is late on a fresh checkpoint). One commit switches
readers to all of it, the view included, once it is complete; until then
they keep seeing the old tables. Layers that were not chosen stay where they are.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.rules import REQUIRED_FIELDS, VALID_COORDINATES
from waypoint.operators.conform import conform
from waypoint.operators.enrich import enrich
from waypoint.operators.latest import latest_per_key
from waypoint.plans.serving import LATEST_ORDER, enriched_history
from waypoint.plans.silver import clean
from waypoint.sources.tables import commit, current, current_note, describe, new_version_id, read_current, stored, version_path, write_version
from waypoint.streaming import layers
from waypoint.streaming.runner import RunReport, run_available

C = PING_CONTRACT
POSITION_COLUMNS = [C.entity, C.latitude, C.longitude, C.event_time]
POSITIONS_SCHEMA = StructType(
    [
        StructField(C.entity, StringType()),
        StructField(C.latitude, DoubleType()),
        StructField(C.longitude, DoubleType()),
        StructField(C.event_time, TimestampType()),
        StructField(C.ingested_at, TimestampType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Where each layer of one deployment lives, under `root`."""

    root: str

    @property
    def bronze_data(self) -> str:
        return f"{self.root}/bronze/data"

    @property
    def schema_store(self) -> str:
        return f"{self.root}/bronze/_schema"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/bronze/_checkpoint"

    def about(self, table: str) -> str:
        return f"{self.root}/_about/{table}"

    @property
    def derived(self) -> str:
        return f"{self.root}/derived"


TABLE_COMMENTS = {
    "bronze_pings": "Raw pings as they landed: text fields, rescued content, run and file of each line",
    "silver_pings": "Clean pings: typed, valid, one row per truck, time and place",
    "gold_pings_enriched": "Every clean ping with its truck's attributes when it was processed",
    "gold_truck_current": "Latest position of every truck with its attributes today",
}
DERIVED_LAYERS = ("silver", "history", "positions")


@dataclass(frozen=True)
class Generation:
    """One set of derived layers with their checkpoints, and how they read raw pings.

    After a rebuild of some layers, `kept` holds the others and the path of
    the generation in which each of them lives on. The watermark's delay and
    the renamed fields hold for all updates and rebuilds until they are changed.
    """

    path: str
    kept: tuple[tuple[str, str], ...] = ()
    delay_seconds: int = C.delay_seconds
    renamed: tuple[tuple[str, str], ...] = ()

    @property
    def contract(self) -> PingContract:
        return replace(C, delay_seconds=self.delay_seconds, renamed=self.renamed)

    def home(self, layer: str) -> str:
        return dict(self.kept).get(layer, self.path)

    @property
    def silver(self) -> str:
        return f"{self.home('silver')}/silver"

    @property
    def history(self) -> str:
        return f"{self.home('history')}/history"

    @property
    def positions(self) -> str:
        return f"{self.home('positions')}/positions"

    @property
    def view(self) -> str:
        """The current-positions view, which belongs to the positions it is made of."""
        return f"{self.home('positions')}/gold_truck_current"

    def recovered(self, layer: str) -> str:
        """Rows of Silver or the history that were added besides their stream."""
        return f"{self.home(layer)}/recovered_{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.home(layer)}/_checkpoints/{layer}"


@dataclass
class UpdateReport:
    """What one update did: per stream, and whether the view was refreshed."""

    streams: dict[str, RunReport] = field(default_factory=dict)
    view_refreshed: bool = False
    view_version: str | None = None


def current_generation(spark: SparkSession, layout: Layout) -> Generation:
    """The generation readers use; the first call creates and commits an empty one."""
    found = current(spark, layout.derived)
    if found is None:
        version = new_version_id()
        commit(spark, layout.derived, version, StructType([]))
        return Generation(version_path(layout.derived, version))
    note = json.loads(current_note(spark, layout.derived) or "{}")
    kept = tuple((layer, note[layer]) for layer in DERIVED_LAYERS if layer in note)
    renamed = tuple(note.get("renamed", {}).items())
    return Generation(version_path(layout.derived, found[0]), kept, note.get("delay_seconds", C.delay_seconds), renamed)


def _make_current(spark: SparkSession, layout: Layout, generation: Generation) -> None:
    """One commit from which readers see the generation, and updates follow its settings."""
    note = dict(generation.kept) | {"delay_seconds": generation.delay_seconds, "renamed": dict(generation.renamed)}
    commit(spark, layout.derived, generation.path.rsplit("/", 1)[-1], StructType([]), note=json.dumps(note))


def read_silver(spark: SparkSession, generation: Generation) -> DataFrame:
    """Silver as a batch table: files its streaming sink committed, and recovered pings."""
    recovered = _recovered(spark, generation, "silver")
    silver = _read_sink(spark, generation.silver, layers.SILVER_SCHEMA)
    return silver if recovered is None else silver.unionByName(recovered)


def read_history(spark: SparkSession, generation: Generation) -> DataFrame:
    """The enriched history as a batch table.

    It has every column that any update wrote, so history keeps an attribute
    dropped from the dimension until a rebuild.
    """
    recovered = _recovered(spark, generation, "history")
    history = _read_sink(spark, generation.history, None)
    return history if recovered is None else history.unionByName(recovered, allowMissingColumns=True)


def _recovered(spark: SparkSession, generation: Generation, layer: str) -> DataFrame | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(generation.recovered(layer))
    except AnalysisException:
        return None  # nothing was ever recovered


def _read_sink(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        # The stream has not written its first batch yet.
        return spark.createDataFrame([], schema)


def _fingerprint(df: DataFrame) -> str:
    """Order-free digest of a table: its columns, row count and the sum of 64-bit row hashes.

    One aggregate over the table, so it costs a scan and no shuffle. Hashing
    skips NULLs, so each column's NULL flag is hashed as well.
    """
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    cols = [c for f in fields for c in (df[f"`{f.name}`"].isNull(), df[f"`{f.name}`"])]
    row_hash = F.xxhash64(*cols).cast("decimal(38,0)") if cols else F.lit(0)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).collect()[0]
    return f"{StructType(fields).simpleString()}:{r['n']}:{r['h']}"


def _save_positions(generation: Generation) -> Callable[[DataFrame, int], None]:
    def save(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every truck's latest row; it replaces the
        # previous version only once written, and a retried batch writes the same rows.
        write_version(batch, generation.positions, note=f"batch {batch_id}")

    return save


def refresh_view(spark: SparkSession, generation: Generation, dim: DataFrame) -> str | None:
    """Join the latest positions to the dimension as it is now and commit a new view version.

    Skipped (returns None) when neither the positions nor the dimension
    changed since the last refresh.
    """
    found = current(spark, generation.positions)
    positions_version = found[0] if found else "none"
    recovered = _recovered(spark, generation, "silver")
    note = f"{generation.positions}|{positions_version}|{_fingerprint(dim)}"
    if recovered is not None:
        note += f"|{recovered.count()}"
    if current(spark, generation.view) is not None and current_note(spark, generation.view) == note:
        return None
    positions = read_current(spark, generation.positions, POSITIONS_SCHEMA)
    if recovered is not None:
        both = positions.unionByName(recovered.select(*positions.columns))
        positions = latest_per_key(both, [C.entity], LATEST_ORDER)
    view = enrich(positions, dim, C.entity, POSITION_COLUMNS, list(C.attributes))
    return write_version(view, generation.view, note=note)


def run_derived(
    spark: SparkSession,
    layout: Layout,
    generation: Generation,
    dim: DataFrame,
    bronze_source: str | None = None,
    chosen: Collection[str] = DERIVED_LAYERS,
) -> dict[str, RunReport]:
    """Bronze to Silver, Silver to history, Silver to positions (those `chosen`), each from its own checkpoint."""
    reports = {}
    if "silver" in chosen:
        bronze = layers.bronze_stream(spark, bronze_source or layout.bronze_data, generation.contract)
        silver = layers.silver_writer(bronze, generation.silver, generation.contract)
        reports["silver"] = run_available(silver, generation.checkpoint("silver"), "silver")
    if "history" in chosen:
        history = layers.history_writer(layers.silver_stream(spark, generation.silver), dim, generation.history)
        reports["history"] = run_available(history, generation.checkpoint("history"), "history")
    if "positions" in chosen:
        positions = layers.positions_writer(layers.silver_stream(spark, generation.silver), _save_positions(generation))
        reports["positions"] = run_available(positions, generation.checkpoint("positions"), "positions")
    return reports


def _has_bronze(spark: SparkSession, layout: Layout) -> bool:
    """False until the first landed file was ingested."""
    try:
        spark.read.schema(layers.BRONZE_SOURCE_SCHEMA).parquet(layout.bronze_data)
    except AnalysisException:
        return False
    return True


def update(
    spark: SparkSession,
    layout: Layout,
    landing: str,
    read_dimension: Callable[[], DataFrame],
    run_at: dt.datetime | None = None,
    landing_glob: str = "*.json",
    delay_seconds: int | None = None,
) -> UpdateReport:
    """One triggered update from newly landed files to a refreshed current-positions view.

    `read_dimension` is called once per update, so the history joins the
    dimension as it stands when the rows are processed. Pings that lag more
    than `delay_seconds` behind the newest one of earlier updates are late; a
    delay given once holds for later updates and rebuilds.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    for table, comment in TABLE_COMMENTS.items():
        describe(spark, layout.about(table), comment)
    report = UpdateReport()
    ingest = layers.bronze_writer(spark, landing, layout.schema_store, layout.bronze_data, run_at, landing_glob)
    report.streams["bronze"] = run_available(ingest, layout.bronze_checkpoint, "bronze")
    generation = current_generation(spark, layout)
    if delay_seconds not in (None, generation.delay_seconds):
        generation = replace(generation, delay_seconds=delay_seconds)
        _make_current(spark, layout, generation)
    dim = read_dimension()
    if _has_bronze(spark, layout):
        report.streams.update(run_derived(spark, layout, generation, dim))
    version = refresh_view(spark, generation, dim)
    report.view_refreshed = version is not None
    report.view_version = version
    return report


def rebuild(
    spark: SparkSession,
    layout: Layout,
    read_dimension: Callable[[], DataFrame],
    bronze_source: str | None = None,
    delay_seconds: int | None = None,
    chosen: Collection[str] = DERIVED_LAYERS,
    renamed: Mapping[str, str] | None = None,
) -> tuple[Generation, UpdateReport]:
    """Rebuild Silver, history, positions and the view from all retained Bronze rows.

    With only "history" or "positions" `chosen`, these are rebuilt from Silver
    as it is, and the other layers stay; the view is renewed with the
    positions. A new Silver always renews all.

    Everything is written into a new generation with new checkpoints, and
    one commit at the end switches readers to it. The
    rebuilt layers may hold more rows than the old ones: rows once dropped as
    late are recovered. `bronze_source` reads Bronze from another folder
    or file (say, a retained copy).

    `renamed` maps contract fields to source fields that are read where the
    contract field is NULL. Like the delay, it holds for later updates and
    rebuilds too, from the commit that switches readers. It needs a new Silver.
    """
    report = UpdateReport()
    version = new_version_id()
    kept, old = {}, current_generation(spark, layout)
    if "silver" not in chosen:
        if renamed is not None:
            raise ValueError("renamed fields take effect in a new Silver: choose it too")
        kept = {layer: old.home(layer) for layer in DERIVED_LAYERS if layer not in chosen}
    generation = replace(
        old, path=version_path(layout.derived, version), kept=tuple(kept.items()),
        delay_seconds=old.delay_seconds if delay_seconds is None else delay_seconds,
        renamed=old.renamed if renamed is None else tuple(renamed.items()),
    )
    dim = read_dimension()
    renewed = [layer for layer in DERIVED_LAYERS if layer not in kept]
    report.streams.update(run_derived(spark, layout, generation, dim, bronze_source, renewed))
    if "history" in renewed:
        _extend_recovered_history(spark, generation, dim)
    if "positions" in renewed:
        report.view_version = refresh_view(spark, generation, dim)
        report.view_refreshed = True
    _make_current(spark, layout, generation)
    return generation, report


def _extend_recovered_history(spark: SparkSession, generation: Generation, dim: DataFrame) -> None:
    """Enrich the recovered Silver pings that the history lacks."""
    pings, done = (_recovered(spark, generation, layer) for layer in ("silver", "history"))
    if pings is not None:
        missing = pings if done is None else pings.join(done.select(*C.key), list(C.key), "left_anti")
        enriched_history(missing, dim).write.mode("append").parquet(generation.recovered("history"))


def recover(spark: SparkSession, layout: Layout, read_dimension: Callable[[], DataFrame]) -> int:
    """Add the pings that were dropped as late to Silver, the history and the view; returns how many Silver got.

    They go beside the streams' own files, which only the streams may write.
    What is added is what each table lacks, so a stopped call is finished by
    the next, and another adds nothing. Recovered pings lie behind the
    watermark, so updates drop their resends as late. A rebuild of Silver makes them part of it.
    """
    generation, dim = current_generation(spark, layout), read_dimension()
    raw = spark.read.schema(layers.bronze_schema(generation.contract)).option("recursiveFileLookup", "true").parquet(layout.bronze_data)
    everything = clean(conform(raw, generation.contract))
    lost = stored(everything.join(read_silver(spark, generation).select(*C.key), list(C.key), "left_anti").select(*C.typed_columns), "late-pings")
    lost.write.mode("append").parquet(generation.recovered("silver"))
    _extend_recovered_history(spark, generation, dim)
    refresh_view(spark, generation, dim)
    return lost.count()


PROGRESS_SCHEMA = (
    "stream string, batch_id bigint, input_rows bigint, dropped_by_watermark bigint, state_rows bigint, "
    "rows_checked bigint, required_fields_failed bigint, valid_coordinates_failed bigint, "
    "watermark string, duration_ms bigint"
)


def progress_table(spark: SparkSession, report: UpdateReport) -> DataFrame:
    """One row per micro-batch of an update's streams, in run order: what each batch read and did.

    `dropped_by_watermark` counts rows the deduplication state refused as
    late, `state_rows` the keys held after the batch (NULL for stateless
    streams), and the rule columns the Silver stream's per-rule failures
    before filtering (NULL on other streams). `watermark` is the event-time
    watermark the batch ran with, the epoch before any was set. The table
    holds one row per batch, never per data row.
    """
    rows = []
    for stream, run in report.streams.items():
        for b in run.progress:
            rules = b.observed.get(layers.RULE_METRICS, {})
            rows.append(
                (
                    stream,
                    b.batch_id,
                    b.input_rows,
                    b.dropped_by_watermark,
                    b.state_rows,
                    rules.get("rows"),
                    rules.get(f"{REQUIRED_FIELDS}_failed"),
                    rules.get(f"{VALID_COORDINATES}_failed"),
                    b.watermark,
                    b.duration_ms,
                )
            )
    table = spark.createDataFrame(rows, PROGRESS_SCHEMA)
    return table.withColumn("watermark", F.to_timestamp("watermark"))


def read_view(spark: SparkSession, layout: Layout) -> DataFrame:
    """The current-positions view as last refreshed, ordered by truck_id."""
    return read_current(spark, current_generation(spark, layout).view).orderBy(C.entity)


def read_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The current version of every table by name; one with nothing committed yet is left out.

    Names: `bronze_pings` (with the stored columns), `silver_pings`,
    `gold_pings_enriched` and `gold_truck_current`.
    """
    from waypoint.plans.ingestion import read_bronze
    from waypoint.sources import schema_store

    found = {}
    columns = schema_store.stored_names(spark, layout.schema_store)
    if columns:
        base = list(C.source_fields)
        found["bronze_pings"] = read_bronze(spark, layout.bronze_data, base + sorted(set(columns) - set(base)))
    generation = current_generation(spark, layout)
    found["silver_pings"] = read_silver(spark, generation)
    try:
        found["gold_pings_enriched"] = read_history(spark, generation)
    except AnalysisException:
        pass
    if current(spark, generation.view) is not None:
        found["gold_truck_current"] = read_current(spark, generation.view)
    return found


def register_views(spark: SparkSession, layout: Layout) -> list[str]:
    """Register the tables as temporary views for SQL access; returns their names.

    Views resolve the version current now; register again after an update to see it.
    """
    tables = read_tables(spark, layout)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return list(tables)
