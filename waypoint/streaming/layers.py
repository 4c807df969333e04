"""The three streaming layers: landed files to Bronze, Bronze to Silver, Silver to history.

Each function builds a streaming query and returns its writer; run it with
`runner.run_available`, which triggers it with `availableNow` on its own
checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.rules import ping_rules
from waypoint.operators.conform import conform
from waypoint.operators.quality import apply_rules
from waypoint.plans.serving import enriched_history
from waypoint.sources import schema_store
from waypoint.sources.landing import discover_fields, parse_lines, with_parsed

# Name of the Silver stream's observed per-rule failure counts in its progress.
RULE_METRICS = "silver_rules"

# Bronze columns the Silver stream reads; drifted columns are never read.
BRONZE_SOURCE_SCHEMA = (
    "truck_id string, latitude string, longitude string, event_ts string, "
    "_rescued_data string, _ingested_at timestamp, _source_file string"
)


# Parts in which copies of a ping are removed before they meet.
SPREAD = 64

# A backlog of landed files is ingested in micro-batches of about this size.
LANDING_BATCH_BYTES = 64 << 30

# Tasks per core that list a landing folder. Spark's own number is one per subfolder up to
# 10,000, and starting so many takes far longer than the listing.
LISTING_TASKS = 4


def landed_lines(spark: SparkSession, landing: str, glob: str = "*.json", batch_bytes: int = LANDING_BATCH_BYTES) -> DataFrame:
    """New lines of landed files, as a stream: the line's text and the file's path.

    Lines end at a line feed only, so a stray carriage return stays inside
    the line's text instead of splitting it. A micro-batch takes files of up
    to `batch_bytes` together, and at least one file.
    """
    listing_tasks = LISTING_TASKS * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks)
    lines = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("lineSep", "\n")
        .option("maxBytesPerTrigger", batch_bytes)
        .load(landing)
    )
    return lines.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"))


def bronze_writer(
    spark: SparkSession,
    landing: str,
    store: str,
    bronze_data: str,
    run_at: dt.datetime,
    glob: str = "*.json",
    batch_bytes: int = LANDING_BATCH_BYTES,
) -> DataStreamWriter:
    """Landed files to Bronze. Each micro-batch widens the stored schema with new fields, then appends.

    A micro-batch writes into its own folder, replaced as a whole if the
    batch is run again after a failure, so a retried batch never doubles rows.
    All rows of one run carry `run_at` as `_ingested_at`.
    """
    stamp = F.lit(run_at).cast("timestamp")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Field discovery and parsing both read the batch; keep it (spilling
        # to disk as needed) so the landed text is read once.
        batch = with_parsed(batch.withColumn("arrived_at", stamp)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            columns = schema_store.evolve(spark, store, discover_fields(batch))
            rows = parse_lines(batch, columns, ingested_at=stamp)
            rows.write.mode("overwrite").parquet(f"{bronze_data}/batch-{batch_id:012d}")
        finally:
            batch.unpersist()

    return landed_lines(spark, landing, glob, batch_bytes).writeStream.foreachBatch(write_batch)


def bronze_schema(contract: PingContract = PING_CONTRACT) -> str:
    """The source columns that Silver is made of, with the fields read in place of renamed ones."""
    return ", ".join([BRONZE_SOURCE_SCHEMA, *[f"`{new}` string" for _, new in contract.renamed]])


def bronze_stream(spark: SparkSession, bronze_data: str, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Bronze rows as a stream, read with the source columns alone."""
    return spark.readStream.schema(bronze_schema(contract)).option("recursiveFileLookup", "true").parquet(bronze_data)


def clean_stream(bronze: DataFrame, contract: PingContract = PING_CONTRACT, validate_first: bool = True) -> DataFrame:
    """Type, validate and deduplicate a Bronze stream under the contract's watermark.

    Validating first keeps invalid rows (say, a clock far ahead) from moving
    the watermark and making later valid rows late. Per-rule failure counts
    are attached as observed metrics named `silver_rules`.
    """
    rules = ping_rules(contract)
    typed = conform(bronze, contract)
    observed = typed.observe(
        RULE_METRICS,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.fails).alias(f"{r.name}_failed") for r in rules],
    )
    if validate_first:
        return deduplicate(apply_rules(observed, rules), contract)
    return apply_rules(deduplicate(observed, contract), rules)


PART = "__part"


def in_parts(pings: DataFrame) -> DataFrame:
    """The rows dealt out at random to `SPREAD` parts."""
    return pings.withColumn(PART, F.floor(F.rand(seed=1) * SPREAD))


def deduplicate(pings: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """One row per ping key of a stream under the contract's watermark.

    Copies of a key are first removed within `SPREAD` random parts, so that those
    of a ping sent over and over meet in many tasks; the few left then meet in one.
    """
    key, parted = list(contract.key), in_parts(pings).withWatermark(contract.event_time, contract.delay)
    return parted.dropDuplicates([*key, PART]).drop(PART).dropDuplicates(key)


def silver_writer(bronze: DataFrame, silver_data: str, contract: PingContract = PING_CONTRACT, validate_first: bool = True) -> DataStreamWriter:
    """Bronze stream to the Silver table: appended Parquet files, exactly once through the sink log."""
    silver = clean_stream(bronze, contract, validate_first).select(*contract.typed_columns)
    return silver.writeStream.format("parquet").outputMode("append").option("path", silver_data)


SILVER_SCHEMA = (
    "truck_id string, latitude double, longitude double, event_ts timestamp, "
    "_ingested_at timestamp, _source_file string, _rescued_data string"
)


def silver_stream(spark: SparkSession, silver_data: str) -> DataFrame:
    """New Silver rows as a stream (only files the Silver sink committed)."""
    return spark.readStream.schema(SILVER_SCHEMA).parquet(silver_data)


def history_writer(silver: DataFrame, dim: DataFrame, history_data: str, broadcast: bool | None = None) -> DataStreamWriter:
    """Silver stream left-joined to the dimension as read for this run, appended to the history.

    The dimension is checked for size once, when the run starts; rows keep
    the attributes they were joined with.
    """
    enriched = enriched_history(silver, dim, broadcast)
    return enriched.writeStream.format("parquet").outputMode("append").option("path", history_data)


def latest_positions_stream(silver: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Per truck, the latest Silver row so far, kept as streaming aggregate state.

    "Latest" is the greatest (event time, run, latitude, longitude), so the
    result equals picking the latest row over all of Silver at once. State
    holds one row per truck, however many pings arrive.
    """
    c = contract
    order = F.struct(
        F.col(c.event_time).alias("e"), F.col(c.ingested_at).alias("i"), F.col(c.latitude).alias("a"), F.col(c.longitude).alias("o")
    )
    latest = silver.groupBy(c.entity).agg(F.max(order).alias("__latest"))
    return latest.select(
        c.entity,
        F.col("__latest.a").alias(c.latitude),
        F.col("__latest.o").alias(c.longitude),
        F.col("__latest.e").alias(c.event_time),
        F.col("__latest.i").alias(c.ingested_at),
    )


def positions_writer(silver: DataFrame, on_positions, contract: PingContract = PING_CONTRACT) -> DataStreamWriter:
    """Latest positions in complete mode, handed to `on_positions(df, batch_id)` after each batch."""
    return latest_positions_stream(silver, contract).writeStream.outputMode("complete").foreachBatch(on_positions)
