"""The next document of each one in the order of ids, without sorting texts or using a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.llm.text import whole
from waypoint.sources.tables import stored


def next_ids(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, next_id: the next smaller id; the largest one after the smallest.

    Ids must be unique, and documents without one are left out; where a table's
    ids may repeat or be missing, pass a struct of the id and a key of the row.
    Ids are range-partitioned and compared within their partition; the gaps
    between partitions are filled from one row per partition.
    """
    ids = docs.select("doc_id", F.length(whole(F.col("text"))).cast("long").alias("n_chars")).filter("doc_id is not null")
    ids = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    tops = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = tops.select(
        F.col("part").alias("of"),
        F.coalesce(F.lag("top").over(Window.orderBy("part")), F.max("top").over(Window.partitionBy())).alias("below"),
    )
    inside = ids.withColumn("next_id", F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return inside.join(below, F.col("part") == F.col("of")).select("doc_id", "n_chars", F.coalesce("next_id", "below").alias("next_id"))


def edited_texts(docs: DataFrame, order: DataFrame) -> DataFrame:
    """doc_id and its text with the last half of the characters replaced by the next document's first ones.

    Only the characters that are needed travel to the document that gets them.
    """
    texts = docs.select("doc_id", whole(F.col("text")).alias("text"))
    wanted = order.select(F.col("next_id"), F.col("doc_id").alias("reader"), F.floor(F.col("n_chars") / 2).cast("int").alias("n"))
    heads = texts.join(wanted, F.col("doc_id") == F.col("next_id")).select("reader", "n", F.substring("text", F.lit(1), F.col("n")).alias("head"))
    kept = F.substring("text", F.lit(1), F.length("text") - F.col("n"))
    return texts.join(heads, F.col("doc_id") == F.col("reader")).select("doc_id", F.concat(kept, "head").alias("text"))
