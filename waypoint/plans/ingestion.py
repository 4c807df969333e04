"""Landing jobs: landed lines to Bronze, field discovery, rejected lines, JSON export."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from waypoint.contract import INGESTED_AT, PING_CONTRACT, RESCUE_COLUMN, SOURCE_FILE, PingContract
from waypoint.functions.parsing import parse_decimal, parse_instant
from waypoint.session import fresh_work_dir
from waypoint.sources import schema_store
from waypoint.sources.landing import (
    FIELDS,
    OBJECT,
    SINGLE,
    discover_fields,
    line_kind,
    parse_lines,
    promote,
    read_landing,
    rejects,
    with_parsed,
    write_landing,
)
from waypoint.sources.tables import read_input

LINE_COLUMNS = ["file_path", "line_no", "arrived_at", "body"]
EXPORT_SCHEMA = "truck_id string, latitude string, longitude string, event_ts string"


def bronze_schema(columns: list[str]) -> StructType:
    """Bronze schema for a list of source columns: all text, then the three lineage columns."""
    schema = StructType()
    for name in [*columns, RESCUE_COLUMN]:
        schema.add(name, StringType())
    return schema.add(INGESTED_AT, TimestampType()).add(SOURCE_FILE, StringType())


INGESTED_FILES = "_ingested_files"


def _record_files(spark: SparkSession, bronze: str) -> tuple[DataFrame, int]:
    """The table of ingested files (file, batch) and the number of the next batch.

    Each run writes a batch folder of its own and then records the files in
    it. A run that stopped in between has left the next batch's folder
    behind, whose files are recorded here before anything else is read.
    """
    path, schema = f"{bronze}/{INGESTED_FILES}", "file string, batch long"
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)
    following = lambda: spark.read.schema(schema).parquet(path).agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    batch = following()
    try:
        written = spark.read.schema(bronze_schema([])).parquet(_batch_folder(bronze, batch))
    except AnalysisException:
        return spark.read.schema(schema).parquet(path), batch
    files = written.select(F.col(SOURCE_FILE).alias("file"), F.lit(batch).cast("long").alias("batch")).distinct()
    files.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path), following()


def _batch_folder(bronze: str, batch: int) -> str:
    return f"{bronze}/batch-{batch:08d}"


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    bronze: str,
    ingested_at: dt.datetime,
    body: str = "body",
    path: str = "file_path",
    arrived_at: str = "arrived_at",
) -> list[str]:
    """One ingestion run over a DataFrame of landed lines.

    Leaves out files that the table of ingested files lists, so no run reads
    old Bronze rows to find new files; extends the stored columns with
    newly seen fields, parses the lines with rescue, stamps them with the run
    time and file, and appends them to the Bronze folder. Returns the Bronze
    source columns after the run.
    """
    known, batch = _record_files(spark, bronze)
    lines = lines.join(known, F.col(path).eqNullSafe(F.col("file")), "left_anti")
    columns = schema_store.evolve(spark, store, discover_fields(lines, body, arrived_at, path))
    rows = parse_lines(lines, columns, body, path, F.lit(ingested_at).cast("timestamp"))
    rows.write.mode("append").parquet(_batch_folder(bronze, batch))
    _record_files(spark, bronze)
    return columns


def read_bronze(spark: SparkSession, bronze: str, columns: list[str]) -> DataFrame:
    """Read Bronze with the stored columns; files written before a column existed read NULL there."""
    return spark.read.schema(bronze_schema(columns)).option("recursiveFileLookup", "true").parquet(bronze)


def landing_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest landed lines into Bronze: text fields, grown schema, rescued extras, run and file stamps."""
    lines = read_input(spark, tables, "landing_lines")
    work = fresh_work_dir(spark, "landing-to-bronze")
    run_at = dt.datetime.now(dt.timezone.utc)
    columns = ingest_lines(spark, lines, f"{work}/_schema", f"{work}/bronze_pings", run_at)
    return read_bronze(spark, f"{work}/bronze_pings", columns)


def schema_drift_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Every top-level field seen in landed objects: first arrival, files, lines, and whether it is a column."""
    lines = read_input(spark, tables, "landing_lines")
    fields = discover_fields(lines)
    schema_store.evolve(spark, f"{fresh_work_dir(spark, 'schema-discovery')}/_schema", fields)
    return promote(fields).select("field_name", "first_seen_at", "files", "lines", "promoted")


def rename_evidence(lines: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """New source fields that could stand in for a required one, with what speaks for and against it.

    Per required and new field: lines where only the new field is set, those
    of them that become valid pings if it is read as the required field (at least
    one), lines where both are set, and the first arrival of a recovered line.
    All pairs of fields are counted in one aggregate per new field.
    """
    c, parsed = contract, with_parsed(lines)
    objects = parsed.where(line_kind("body", F.col(FIELDS), F.col(SINGLE)) == OBJECT)
    texts = objects.select("arrived_at", F.transform_values(FIELDS, lambda k, v: v.cast("string")).alias("texts"))
    in_bounds = lambda text, bounds: F.coalesce(parse_decimal(text).between(*bounds), F.lit(False))
    fits = {
        c.entity: lambda text: text.isNotNull(),
        c.latitude: lambda text: in_bounds(text, c.latitude_bounds),
        c.longitude: lambda text: in_bounds(text, c.longitude_bounds),
        c.event_time: lambda text: parse_instant(text).isNotNull(),
    }
    own = F.struct(*[
        F.struct(F.col("texts")[r].isNotNull().alias("set"), fit(F.col("texts")[r]).alias("fits")).alias(r) for r, fit in fits.items()
    ])
    new = F.map_filter("texts", lambda k, v: v.isNotNull() & ~k.isin(*fits))
    # One row per line and new field; the generator keeps the line's own fields from being parsed again for each.
    pairs = texts.select("arrived_at", F.inline(F.array(F.struct(own.alias("own"), new.alias("new"))))).select(
        "arrived_at", "own", F.explode("new").alias("new_field", "text")
    )

    def evidence(required: str) -> Column:
        is_set = F.col(f"own.{required}.set")
        recovered = ~is_set & fits[required](F.col("text"))
        for other in fits:
            if other != required:
                recovered &= F.col(f"own.{other}.fits")
        return F.struct(
            F.lit(required).alias("required_field"), F.count_if(~is_set).alias("missing_lines"), F.count_if(recovered).alias("recovered_lines"),
            F.count_if(is_set).alias("both_lines"), F.min(F.when(recovered, F.col("arrived_at"))).alias("first_seen_at"),
        )

    counted = pairs.groupBy("new_field").agg(F.array(*[evidence(r) for r in fits]).alias("found"))
    found = counted.select("new_field", F.inline("found")).where("recovered_lines > 0")
    return found.select("required_field", "new_field", "missing_lines", "recovered_lines", "both_lines", "first_seen_at")


def rename_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """New source fields that look like a renamed required field; nothing is renamed or stored."""
    return rename_evidence(read_input(spark, tables, "landing_lines"))


def landing_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines that cannot become a record, written to a quarantine table."""
    lines = read_input(spark, tables, "landing_lines").select(*LINE_COLUMNS)
    quarantine = f"{fresh_work_dir(spark, 'line-rejects')}/landing_rejects"
    rejects(lines).write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine).select(*LINE_COLUMNS, "reason")


def landing_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write Bronze source fields as new JSON Lines files with explicit nulls, and read them back."""
    c = PING_CONTRACT
    bronze = read_input(spark, tables, "bronze_pings").select(*c.source_fields)
    folder = f"{fresh_work_dir(spark, 'json-export')}/landing"
    write_landing(bronze, folder)
    return read_landing(spark, folder, EXPORT_SCHEMA)
