"""Mixing sources to target weights: how often to repeat each document of a training mix.

Sources share the corpus's words by weight, but no source may be repeated more
than `max_epochs` times: targets are clamped there and the excess goes to the
other sources by weight, until none is above its clamp. That fixed point is
target = min(clamp, level x weight) for one common level, found by running
sums over the sources in the order in which they would be clamped.

A source's documents are taken whole as many times as fit in its target; the
rest is a seeded sample: documents fall into fine bins by a hash of their id,
leading bins are taken as long as they fit in the missing words, and then the
one bin that comes nearest to what is still missing. Counts per bin are summed
before anything is shuffled, so a hot source costs no more than any other, and
reruns agree.

Defined results for odd input: null texts have no words; documents without a
source form one source, last in order; repeated rows and rows without an id
count like any others (equal ids fall in the same bin); an empty table gives
an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.llm.text import words
from waypoint.sources.tables import stored


@dataclass(frozen=True)
class Mix:
    """Weights go to the sources in code-point order, repeating; `bins` bounds the sampled cut's coarseness."""

    weights: tuple[float, ...] = (5, 2, 1)
    max_epochs: int = 3
    seed: int = 17
    bins: int = 1 << 12


def size_and_bin(mix: Mix, doc_id: str = "doc_id", text: str = "text") -> tuple[Column, Column]:
    """Words of a document, and the sampling bin of its id."""
    return F.size(words(F.col(text))).cast("long"), F.pmod(F.xxhash64(F.lit(mix.seed), doc_id), F.lit(mix.bins))


def targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Adds `target`, in words, to (source, source_size). One row per source, so single-task windows are small."""
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    everything = Window.partitionBy()
    before = Window.orderBy("clamp_level", "rank").rowsBetween(Window.unboundedPreceding, -1)
    # If sources are clamped in this order, the level that those from here on would get.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("clamp").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("rank", rank)
        .withColumn("weight", F.get(weights, (F.col("rank") - 1) % len(mix.weights)))
        .withColumn("clamp", F.col("source_size") * F.lit(float(mix.max_epochs)))
        .withColumn("clamp_level", F.col("clamp") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("clamp_level"), F.struct("clamp_level", "rank", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("clamp", F.coalesce(F.col("level") * F.col("weight"), F.col("clamp"))).alias("target"))
    )


def plan(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """source, source_size, target, whole (repetitions of every document), last_bin and extra_bin (sampled once more).

    `sizes` holds source, size and bin of every document.
    """
    bins = stored(sizes.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    sources = targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
    sources = sources.withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0))
    ).withColumnRenamed("source", "of")
    of_source = Window.partitionBy("source")
    reached = bins.withColumn("reached", F.sum("size").over(of_source.orderBy("bin")))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    cut = reached.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("fits", F.col("reached") <= missing)
    filled = F.coalesce(F.max(F.when(F.col("fits"), F.col("reached"))).over(of_source), F.lit(0))
    return stored(
        cut.withColumn("gap", missing - filled)
        .groupBy("source", "source_size", "target", "whole", "gap")
        .agg(
            F.max(F.when(F.col("fits"), F.col("bin"))).alias("last_bin"),
            F.min(F.when(~F.col("fits"), F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "bin"))).alias("extra"),
        )
        .select(
            "source", "source_size", "target", "whole",
            F.coalesce(F.when(missing >= 1, F.col("last_bin")), F.lit(-1)).alias("last_bin"),
            F.coalesce(F.when(F.col("extra.off") < F.col("gap"), F.col("extra.bin")), F.lit(-1)).alias("extra_bin"),
        ),
        "mix-plan",
    )


def _copies() -> Column:
    return (F.col("whole") + ((F.col("bin") <= F.col("last_bin")) | (F.col("bin") == F.col("extra_bin"))).cast("long")).cast("long")


def mix_sizes(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """doc_id, size, source_size, target, copies, taken of every document."""
    size, bin_ = size_and_bin(mix)
    sizes = stored(docs.select("doc_id", "source", size.alias("size"), bin_.alias("bin")), "mix-sizes")
    chosen = plan(sizes, mix).withColumnRenamed("source", "of")
    return sizes.join(chosen, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies"), (F.col("size") * _copies()).alias("taken")
    )


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix with all their columns, each row as often as the mix takes it."""
    size, bin_ = size_and_bin(mix)
    chosen = plan(docs.select("source", size.alias("size"), bin_.alias("bin")), mix).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source"), bin_.alias("bin"))
    return (
        rows.join(chosen, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))))
        .select("doc.*")
    )
