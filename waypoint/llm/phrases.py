"""Word phrases that occur together more often than their parts alone, per language.

Words are numbered by falling frequency. Counting the pairs of neighbouring
numbers in a block of text is then direct: the numbers are cut into square
tiles, and the tiles of frequent words, which hold most pairs, are counted as
dense arrays; the other pairs are sorted as coordinates. Only pairs that are
frequent in the whole corpus are numbered again, so that two overlapping pairs
count as a phrase of three words, and two overlapping phrases of three as one of
four. A phrase is never more frequent than its parts, so this misses none.

A block of text keeps its distinct pairs, and only these and their counts are
exchanged, packed, with buckets of pairs that add them up and answer which are
frequent. No word or pair gathers its occurrences in one place.

Defined results for odd input: null and empty texts have no words; a null
language counts as `und`; repeated rows count each time; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from waypoint.llm.text import byte_blocks
from waypoint.sources.tables import stored

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase is dropped if a longer one holds it in so many percent of its occurrences.
COVERED_PERCENT = 80
SCORE_OF_CERTAIN = 1_000_000

# Text is counted in blocks of about so many bytes; a longer document is a block of its own.
BLOCK_BYTES = 16_000_000
# Words on a side of a tile, and how many tiles on each side are counted as dense arrays.
TILE = 1024
DENSE_TILES = 2
# A bucket of pairs for about so many words of the corpus.
BUCKET_WORDS = 4_000_000

SPACES = b" \t"
BREAKS = b".,;:!?\n\v\f\r"
LETTER, SPACE, BREAK = 0, 1, 2
_KIND = np.full(256, LETTER, np.uint8)
_KIND[list(SPACES)], _KIND[list(BREAKS)] = SPACE, BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, the text of each, and whether it follows another word of its piece."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    kind = _KIND[data]
    letter = kind == LETTER
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[letter]])])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right") if texts else starts
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    return words, text, np.append(False, piece[1:] == piece[:-1])[: len(starts)]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """left, right and count of the distinct pairs, and which of them each given pair is."""
    parts, of, n_found = [], np.empty(len(left), np.int32), 0
    tile = np.where(np.maximum(left, right) < TILE * DENSE_TILES, left // TILE * DENSE_TILES + right // TILE, -1).astype(np.int8)
    for n in range(-1, DENSE_TILES**2):
        here = np.flatnonzero(tile == n)
        first, second = left[here], right[here]
        if n < 0:  # sparse: sorted coordinates
            width = np.int64(right.max(initial=0)) + 1
            pairs, place, counts = np.unique(first * width + second, return_inverse=True, return_counts=True)
            first, second = pairs // width, pairs % width
        else:
            cell = first % TILE * TILE + second % TILE
            counts = np.bincount(cell, minlength=TILE * TILE)
            used = np.flatnonzero(counts)
            place = (np.cumsum(counts > 0) - 1)[cell]
            first, second, counts = n // DENSE_TILES * TILE + used // TILE, n % DENSE_TILES * TILE + used % TILE, counts[used]
        of[here] = n_found + place
        parts.append((first, second, counts))
        n_found += len(first)
    return *map(np.concatenate, zip(*parts)), of


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: first all their lowest bytes, then the next."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _unpack(packed: bytes, kind: type, rows: int = 1) -> np.ndarray:
    bytewise = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(bytewise.T).view(kind).reshape(rows, -1)


def _pack_codes(codes: np.ndarray) -> bytes:
    """Codes of neighbouring units, with gaps (-1) of any length as one."""
    gap = codes < 0
    return _pack(codes[~(gap & np.append(False, gap[:-1]))[: len(codes)]].astype(np.int32))


def _lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of text as codes of their distinct words, with the language, text and count of each word."""
    texts = ArrayType(StringType())
    schema = StructType([
        StructField("codes", BinaryType()), StructField("counts", ArrayType(LongType())), StructField("lang", texts), StructField("word", texts)
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_blocks(batches, BLOCK_BYTES):
            words, text, follows = split_words([t or b"" for t in batch["text"].cast(pa.large_binary()).to_pylist()])
            words, langs = words.dictionary_encode(), batch["lang"].dictionary_encode()
            n_words = max(len(words.dictionary), 1)
            in_lang = langs.indices.to_numpy().astype(np.int64)[text] * n_words + words.indices.to_numpy()
            distinct, codes, counts = np.unique(in_lang, return_inverse=True, return_counts=True)
            lists = counts, langs.dictionary.take(pa.array(distinct // n_words)), words.dictionary.take(pa.array(distinct % n_words)).cast(pa.binary()).cast(pa.string())
            packed = _pack_codes(np.insert(codes, np.flatnonzero(~follows), -1))
            yield pa.RecordBatch.from_arrays([pa.array([packed]), *(_lists([0, len(v)], v) for v in lists)], names=schema.names)

    read_docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(read, schema)
    return stored(read_docs.withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def _pair_blocks(blocks: DataFrame, units: DataFrame, buckets: int, again: bool) -> DataFrame:
    """Blocks as codes of their distinct pairs of neighbouring frequent units, and these pairs in buckets.

    `units` says which units of each block (`of`) are frequent: rows of at (the
    unit's code), number and count, or several packed as `hits`. The result has a
    row with the `codes` of each block, unless they are not needed `again`, and
    rows with its `pairs` of each bucket, the first of which has the code `first`.
    """
    schema = StructType([
        StructField("block", LongType()), StructField("codes", BinaryType()), StructField("bucket", LongType()),
        StructField("first", LongType()), StructField("pairs", BinaryType()),
    ])
    arrow_schema = pa.schema([("block", pa.int64()), ("codes", pa.binary()), ("bucket", pa.int64()), ("first", pa.int64()), ("pairs", pa.binary())])

    def pair(block: pa.Table, units: pa.Table) -> pa.Table:
        if not block.num_rows or not units.num_rows:
            return arrow_schema.empty_table()
        if "hits" in units.column_names:
            at, number, count = np.concatenate([_unpack(h, np.int64, 3) for h in units["hits"].to_pylist()], axis=1)
        else:
            at, number, count = (units[c].to_numpy() for c in ("at", "number", "count"))
        order, codes = np.argsort(-count), _unpack(block["codes"][0].as_py(), np.int32)[0]
        number, rank = number[order], np.full(max(at.max(), codes.max()) + 2, -1, np.int32)  # the last one stands for gaps
        rank[at[order]] = np.arange(len(order))
        ranks = rank[codes]
        both = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
        left, right, counts, of = count_pairs(ranks[both], ranks[both + 1])
        pairs = np.stack([number[left], number[right], counts])
        bucket = _bucket(pairs[0], pairs[1], buckets)
        order = np.argsort(bucket, kind="stable")
        pairs, bucket = pairs[:, order], bucket[order]
        firsts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        rows = [{"bucket": bucket[i], "first": i, "pairs": _pack(pairs[:, i:end])} for i, end in zip(firsts, [*firsts[1:], len(bucket)])]
        if again:
            code = np.empty(len(order), np.int32)
            code[order] = np.arange(len(order))
            codes = np.full(len(ranks), -1, np.int32)
            codes[both] = code[of]
            rows.append({"codes": _pack_codes(codes)})
        return pa.Table.from_pylist([{"block": block["block"][0].as_py()} | row for row in rows], arrow_schema)

    paired = blocks.select("block", "codes").groupBy("block").cogroup(units.groupBy("of")).applyInArrow(pair, schema)
    return stored(paired, "pair-blocks")


def _bucket(left: np.ndarray, right: np.ndarray, buckets: int) -> np.ndarray:
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(32)).astype(np.int64) % buckets


def _frequent_pairs(blocks: DataFrame, again: bool) -> DataFrame:
    """Per bucket the number, left, right and count of its frequent pairs, and for each block (`of`) its `hits` among them."""
    numbers = ArrayType(LongType())
    schema = StructType([
        StructField("of", LongType()), StructField("hits", BinaryType()),
        *(StructField(c, numbers) for c in ("number", "left", "right", "count")),
    ])

    def add_up(chunks: pa.Table) -> pa.Table:
        pairs = [_unpack(p, np.int64, 3) for p in chunks["pairs"].to_pylist()]
        ends = np.cumsum([p.shape[1] for p in pairs])
        left, right, counts = np.concatenate(pairs, axis=1)
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts[order], starts)
        frequent = np.flatnonzero(totals >= LEAST_COUNT)
        number = np.full(len(totals), -1)
        number[frequent] = (chunks["bucket"][0].as_py() << 32) + np.arange(len(frequent))
        found = number[frequent], left[starts[frequent]], right[starts[frequent]], totals[frequent]
        of, hits = [None], [None]
        if again:
            pair = np.empty(len(order), np.int64)
            pair[order] = np.cumsum(new) - 1
            for block, first, begin, end in zip(chunks["block"].to_pylist(), chunks["first"].to_pylist(), [0, *ends], ends):
                at = np.flatnonzero(number[pair[begin:end]] >= 0)
                if len(at):
                    hit = pair[begin + at]
                    of.append(block)
                    hits.append(_pack(np.stack([first + at, number[hit], totals[hit]])))
        lists = [_lists([0, *[len(frequent)] * len(of)], v) for v in found]
        return pa.Table.from_arrays([pa.array(of, pa.int64()), pa.array(hits, pa.binary()), *lists], names=schema.names)

    chunks = blocks.filter("bucket is not null").select("bucket", "block", "first", "pairs")
    return stored(chunks.groupBy("bucket").applyInArrow(add_up, schema), "frequent-pairs")


def _weakest_cut() -> Column:
    """score, l and r of the cut into two parts that scores lowest, the first of several."""
    return F.expr(f"""
        array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', cast(count as decimal(20, 0)) * {2 * SCORE_OF_CERTAIN} div (heads[k - 1] + tails[size(words) - k - 1]),
            'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1])))
    """)


def mine(docs: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n, score of every phrase of two to four words that no longer one mostly covers.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut, `n` all
    words of the language. `docs` has `text` and `lang`.
    """
    blocks = _word_blocks(docs)
    held = blocks.select("block", F.posexplode(F.arrays_zip("lang", "word", "counts")).alias("at", "unit")).select("block", "at", "unit.*")
    words = stored(held.groupBy("lang", "word").agg(F.sum("counts").alias("count")), "words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    buckets = (words.agg(F.sum("count")).first()[0] or 0) // BUCKET_WORDS + 1
    # heads and tails: counts of the phrase's first and last 1, 2, ... words.
    phrases = stored(words.filter(F.col("count") >= LEAST_COUNT).select(
        F.monotonically_increasing_id().alias("number"), "lang", "word",
        F.array("word").alias("words"), F.array("count").alias("heads"), F.array("count").alias("tails"), "count",
    ), "frequent-words")
    units = held.join(phrases.select("lang", "word", "number", "count"), ["lang", "word"]).select(F.col("block").alias("of"), "at", "number", "count")
    results = []
    for size in range(2, MOST_WORDS + 1):
        again = size < MOST_WORDS
        blocks = _pair_blocks(blocks, units, buckets, again)
        frequent = _frequent_pairs(blocks, again)
        blocks, units = blocks.filter("codes is not null"), frequent.filter("of is not null").select("of", "hits")
        pairs = frequent.filter("of is null").select(F.inline(F.arrays_zip("number", "left", "right", "count")))
        first = phrases.select(F.col("number").alias("left"), "lang", "words", "heads")
        last = phrases.select(F.col("number").alias("right"), F.element_at("words", -1).alias("word"), "tails")
        parts, phrases = phrases, stored(pairs.join(first, "left").join(last, "right").select(
            "number", "lang", "left", "right", F.concat("words", F.array("word")).alias("words"),
            F.concat("heads", F.array("count")).alias("heads"), F.concat("tails", F.array("count")).alias("tails"), "count",
        ), "frequent-phrases")
        if size > 2:
            results.append(_uncovered(parts, phrases))
    results.append(phrases)
    found = results[0].select("lang", "words", "heads", "tails", "count")
    for more in results[1:]:
        found = found.union(more.select(*found.columns))
    return found.withColumn("cut", _weakest_cut()).join(totals, "lang").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def _uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases without those that a phrase with one more word mostly covers.

    A phrase with two more words that covers one also holds a phrase with one more that does.
    """
    within = longer.select(F.explode(F.array("left", "right")).alias("number"), "count").groupBy("number").agg(F.max("count").alias("within"))
    return phrases.join(within, "number", "left").filter(
        F.coalesce(100 * F.col("within") < COVERED_PERCENT * F.col("count"), F.lit(True))
    )


def best(phrases: DataFrame, n: int) -> DataFrame:
    """The `n` phrases of each language that score highest, with their `rank`.

    Each of many groups of a language first keeps its own best, so that no task sorts a whole language.
    """
    groups = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    of_group = Window.partitionBy("lang", "group").orderBy(*order)
    kept = phrases.withColumn("group", F.xxhash64("phrase") % groups).withColumn("rank", F.row_number().over(of_group)).filter(F.col("rank") <= n)
    ranked = kept.drop("group").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= n)
