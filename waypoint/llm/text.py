"""Expressions on whole texts, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.sources.tables import stored

# Elements that `running` combines at a time.
RUNNING_BLOCK = 256
# Words are runs of characters other than the space and U+0009 to U+000D.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    A lambda that mentions a plain column expression computes it again for
    every element; binding the expression to a lambda variable first does not.
    """
    return F.transform(F.array(value), body)[0]


def running(values: Column, add: Callable[[Column, Column], Column], kind: str = "int") -> Column:
    """For each element of an array, all elements up to it combined by `add`.

    Blocks of elements are combined first, so that no step copies all results so far.
    """
    none = F.array().cast(f"array<{kind}>")

    def within(block: Column) -> Column:
        return F.aggregate(block, none, lambda done, v: F.concat(done, F.array(F.coalesce(add(F.get(done, F.size(done) - 1), v), v))))

    def in_blocks(values: Column) -> Column:
        begins = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(RUNNING_BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(begins, lambda i: within(F.slice(values, i, F.lit(RUNNING_BLOCK))))

    def joined(blocks: Column) -> Column:
        ends = within(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(ends, lambda ends: F.flatten(F.transform(
            blocks, lambda b, n: F.when(n == 0, b).otherwise(F.transform(b, lambda v: add(F.get(ends, n - 1), v)))
        )))

    return let(let(values, in_blocks), joined)


def whole(text: Column) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null or white space only."""
    return F.filter(F.split(whole(text), f"{SPACE}+"), lambda w: w != "")


def with_weights(docs: DataFrame, *within: str) -> DataFrame:
    """The rows with `weight`: 1 / the number of rows with the same text and the same values of `within`.

    A rounded sum of weights counts each distinct text once. Only hashes are
    grouped, and only those of repeated texts are joined.
    """
    hashed = docs.withColumn("text_hash", F.xxhash64(*within, whole(F.col("text"))))
    repeated = stored(hashed.groupBy("text_hash").agg((1 / F.count("*")).alias("weight")).filter("weight < 1"), "repeated-texts")
    return hashed.join(repeated, "text_hash", "left").drop("text_hash").withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def byte_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches of about `size` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        begins = np.unique(np.cumsum(lengths, dtype=np.int64) // size, return_index=True)[1].tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)
