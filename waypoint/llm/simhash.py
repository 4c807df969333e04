"""SimHash near-duplicates: fingerprints that differ in at most two of 64 bits, found by covering masks.

Each of seven structured masks keeps about half of the bits. Bits are assigned
to the non-zero vectors of three bits, and a mask keeps those with an odd
product with its own vector; for any two bits some mask drops both, so every
pair within the radius agrees on the kept bits of at least one mask.

Only distinct fingerprints are compared. Buckets of a mask with few of them
are compared pair by pair. Fingerprints from fuller buckets are linked through
the values one bit away from them instead: two values are within two bits
exactly if they share such a neighbour or one is the other's, so this finds
the same links in steps that grow with the fingerprints, not their pairs.

Defined results for odd input: null texts and texts without words have
fingerprint zero, linked like any other; repeated rows and repeated ids link
through their fingerprints; rows without an id get a component if an equal or
near document has an id, else null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from waypoint.llm.components import connected_components
from waypoint.sources.tables import stored

SHINGLE_WORDS = 3
SEED = 42
# Buckets with more distinct fingerprints are linked without comparing pairs.
PAIRED_BUCKET = 50

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; as a signed integer."""
    # bytes.split() splits at the space and U+0009 to U+000D only.
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    shingles = zip(*(found[n:] for n in range(shingle_words))) if len(found) >= shingle_words else [found]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[begin : begin + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """SimHash of each text."""
    return pa.array([fingerprint_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.int64())


def covering_masks() -> list[int]:
    """Seven masks of which, for any two of 64 bits, one drops both; as signed integers."""
    vectors = [1 + bit % 7 for bit in range(64)]
    masks = [sum(1 << bit for bit, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, 8)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _xor_one_bit(value: Column) -> list[Column]:
    bits = [1 << b for b in range(63)] + [-(1 << 63)]
    return [value.bitwiseXOR(F.lit(b).cast("bigint")) for b in bits]


def near_links(nodes: DataFrame) -> DataFrame:
    """Links a, b that connect all of `nodes` (node, bits; bits distinct) within two differing bits of each other."""
    tables = F.array(*(F.struct(F.lit(n).alias("mask"), F.col("bits").bitwiseAND(F.lit(m).cast("bigint")).alias("kept")) for n, m in enumerate(covering_masks())))
    rows = nodes.select("node", "bits", F.explode(tables).alias("bucket")).select("node", "bits", "bucket.*")
    sizes = rows.groupBy("mask", "kept").count().filter("count > 1")
    shared = stored(rows.join(sizes, ["mask", "kept"]), "simhash-buckets")
    small, other = shared.filter(F.col("count") <= PAIRED_BUCKET), ["mask", "kept"]
    pairs = (
        small.select(*other, F.col("node").alias("a"), F.col("bits").alias("a_bits"))
        .join(small.select(*other, F.col("node").alias("b"), F.col("bits").alias("b_bits")), other)
        .filter((F.col("a") > F.col("b")) & (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 2))
        .select("a", "b")
    )
    full = shared.filter(F.col("count") > PAIRED_BUCKET).select("node", "bits").distinct()
    around = full.select("node", F.explode(F.array("bits", *_xor_one_bit(F.col("bits")))).alias("near"))
    first = around.groupBy("near").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return pairs.union(around.join(first, "near").select(F.col("node").alias("a"), "b").filter("a > b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, bits, component_id (smallest id reachable over links, itself included) of every document."""
    prints = stored(docs.select("doc_id", fingerprint("text").alias("bits")), "simhash-fingerprints")
    # Fingerprints are linked by their own value, so that those of rows without an id link others too.
    nodes = stored(prints.groupBy(F.col("bits").alias("node")).agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    component = connected_components(near_links(nodes.select("node", F.col("node").alias("bits"))))
    grouped = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(ids, "component").select(F.col("node").alias("bits"), "component_id")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Exactly one document of each group, with all columns: the one with the smallest id, or any if none has an id.

    Rows are told apart by a stored key of their own, so ids may repeat or be missing.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    members = rows.select("row", F.col("doc.doc_id").alias("id")).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    copies = members.join(first, "component_id").filter("row <> first").select(F.col("row").alias("copy"))
    return rows.join(copies, F.col("row") == F.col("copy"), "left_anti").select("doc.*")
