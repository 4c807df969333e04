"""A changed reading rule and a refresh of the history alone, over the tables."""

import pytest
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_dir
from waypoint.contract import PING_CONTRACT
from waypoint.plans.maintenance import backfill_active_flag
from waypoint.plans.rebuild import adopt_renamed_latitude, selective_refresh
from waypoint.plans.serving import enriched_history, extend_history, refresh_history
from waypoint.plans.silver import clean, clean_pings_batch, silver_by_runs, typed_bronze
from waypoint.operators.conform import conform

KEY = list(PING_CONTRACT.key)


def same(a, b):
    return normalize(a.collect()) == normalize(b.collect())


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_pings_recovered_by_the_renamed_field(spark, which):
    tables = str(data_dir() / which)
    found = adopt_renamed_latitude(spark, tables)
    raw = spark.read.parquet(f"{tables}/bronze_pings.parquet").withColumn("latitude", F.expr("case when latitude is null then lat else latitude end"))
    known = normalize(clean_pings_batch(spark, tables).select(*KEY).collect())
    expected = normalize(clean(conform(raw)).select(*KEY).collect()) - known
    assert normalize(found.select(*KEY).collect()) == expected
    assert found.columns == list(PING_CONTRACT.typed_columns)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_only_the_history_is_refreshed(spark, which, tmp_path):
    tables = str(data_dir() / which)
    silver, dim = silver_by_runs(spark, tables), backfill_active_flag(spark, tables)
    assert same(selective_refresh(spark, tables), enriched_history(silver, dim))
    # Runs processed after the refresh are added to the new history, and none twice.
    old, path = spark.read.parquet(f"{tables}/truck_details.parquet"), f"{tmp_path}/history"
    half = typed_bronze(spark, tables).selectExpr("percentile_approx(_ingested_at, 0.5)").first()[0]
    early = silver.where(F.col("_ingested_at") <= half)
    extend_history(early, old, path)
    refresh_history(early, dim, path)
    later = enriched_history(silver.where(F.col("_ingested_at") > half), old)
    assert same(extend_history(silver, old, path), enriched_history(early, dim).union(later))
