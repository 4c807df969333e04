"""Passages that occur elsewhere: every byte within a 200-byte string that also starts at another place goes.

Sorting all suffixes of a corpus would move every byte many times. Instead,
suffixes are put into buckets, and only buckets that are still undecided are
refined. The first bucket is that of a 64-byte string: each 200-byte window is
represented by the one of its 64-byte strings with the least name, which is the
same one wherever the window occurs. The name of a string is made from the
names of its halves, so names at later offsets are reused as strings double.

Neighbouring windows with the same representative form a run. A run whose
bucket holds nothing else is unique; a run that occurs as a whole elsewhere is
repeated. What remains, mostly runs that an edit cuts through, is split into
smaller runs with longer common strings, down to single windows, and judged
again, together with one copy of each repeated run in the same bucket. Work grows with the text and with the places where copies begin to
differ, never with pairs of copies.

Defined results for odd input: null and empty texts have no bytes; texts
shorter than a window are kept whole; copies of a document lose all windows in
every copy; an empty table gives an empty result. Keys must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from waypoint.sources.tables import stored

WINDOW = 200
BUCKET_STRING = 64
# Offsets between a window and its representative, and how many of them a run covers when it is split.
OFFSETS = WINDOW - BUCKET_STRING + 1
SPLITS = (16, 1)
# Names keep this many low bits for their position; a text is worked through in chunks that these bits can number.
PLACE_BITS = 20
CHUNK = (1 << PLACE_BITS) - WINDOW

_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUN_FIELDS = [
    StructField("start", LongType()), StructField("windows", IntegerType()), StructField("back", IntegerType()),
    StructField("core", LongType()), StructField("whole", LongType()),
]


def names(text: np.ndarray) -> np.ndarray:
    """A 64-bit name for the 64-byte string at each position: equal strings have equal names."""
    found, length = text.astype(np.uint64), 1
    while length < 8:  # up to eight bytes, the name is the string itself
        found = found[:-length] | found[length:] << np.uint64(8 * length)
        length *= 2
    while length < BUCKET_STRING:
        mixed = found[:-length] * _ODD_1 + found[length:]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _ODD_2
        found, length = mixed ^ mixed >> np.uint64(29), 2 * length
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """document, start, windows, back, core and whole of every run in documents that lie end to end.

    `back` is how far the representative lies behind the run's start, `core` its
    name and `whole` a hash of all the run's bytes.
    """
    parts, view = [[np.array([], np.int64)] * 6], memoryview(data)
    begins = np.append(0, ends)
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        chunk = data[at : at + CHUNK + WINDOW - 1]
        named = names(chunk)
        place = np.arange(len(named), dtype=np.uint64)
        low = np.uint64((1 << PLACE_BITS) - 1)
        chosen = (_least(named & ~low | place, OFFSETS) & low).astype(np.int64)
        document = np.searchsorted(ends, at + np.arange(len(chunk)), "right").astype(np.int32)
        starts = np.flatnonzero(document[: len(chosen)] == document[WINDOW - 1 :])
        if not len(starts):
            continue
        chosen, document = chosen[starts], document[starts]
        first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])))
        windows = np.diff(np.append(first, len(starts)))
        begin, document, chosen = starts[first], document[first].astype(np.int64), chosen[first]
        whole = [xxhash.xxh3_64_intdigest(view[s : s + n]) for s, n in zip((at + begin).tolist(), (windows + WINDOW - 1).tolist())]
        parts.append([document, at + begin - begins[document], windows, chosen - begin, named[chosen].view(np.int64), np.array(whole, np.uint64).view(np.int64)])
    return tuple(map(np.concatenate, zip(*parts)))


def _with_runs(docs: DataFrame) -> DataFrame:
    schema = StructType([docs.schema["key"], *RUN_FIELDS])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
            document, *columns = find_runs(data, bounds[1:] - bounds[0])
            arrays = [batch["key"].take(pa.array(document)), *(pa.array(c, pa.int32() if f.dataType == IntegerType() else pa.int64()) for c, f in zip(columns, RUN_FIELDS))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select("key", "text").mapInArrow(find, schema)


def split_run(text: bytes, start: int, windows: int, back: int, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """start, windows, back, core and whole of the parts of a run whose windows lie `size` or fewer offsets apart.

    Parts are cut at multiples of `size` before the representative, so equal
    windows fall into parts that share their core, the bytes common to all windows of a full part.
    """
    for part in range((back - windows + 1) // size, back // size + 1):
        first = max(0, back - (part + 1) * size + 1)
        last = min(windows - 1, back - part * size)
        core = text[back - part * size : back - (part + 1) * size + 1 + WINDOW]
        yield (
            start + first, last - first + 1, back - first,
            xxhash.xxh3_64_intdigest(core, part), xxhash.xxh3_64_intdigest(text[first : last + WINDOW]),
        )


def _split(runs: DataFrame, size: int) -> DataFrame:
    """The parts of runs, each with its text; single windows are not split again and have none."""
    schema = StructType([runs.schema["key"], *RUN_FIELDS, StructField("text", BinaryType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, at = [], [], []
            columns = [batch[c].to_pylist() for c in ("text", "start", "windows", "back")]
            for n, (text, start, windows, back) in enumerate(zip(*columns)):
                for row in split_run(text, start, windows, back, size):
                    rows.append(row)
                    texts.append(text[row[0] - start : row[0] - start + row[1] + WINDOW - 1] if size > 1 else b"")
                    at.append(n)
            numbers = np.array(rows, np.uint64).reshape(-1, len(RUN_FIELDS)).view(np.int64)
            arrays = [pa.array(numbers[:, n].copy()).cast(pa.int32() if f.dataType == IntegerType() else pa.int64()) for n, f in enumerate(RUN_FIELDS)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(at, pa.int64())), *arrays, pa.array(texts, pa.binary())], names=schema.names)

    return runs.select("key", "start", "windows", "back", "text").mapInArrow(split, schema)


def _judged(runs: DataFrame) -> DataFrame:
    """The runs that share their bucket, with `repeated` and `undecided`.

    A run is repeated if it occurs more than once as a whole. It is undecided
    if it occurs once, as parts of it may occur in others; one copy of each
    repeated run in its bucket stays with it for comparison.
    """
    copy = F.xxhash64("key", "start")
    sizes = runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(copy).alias("kept_copy"))
    shared = sizes.groupBy("core").agg(F.sum("n").alias("in_bucket"), F.min("n").alias("fewest")).filter("in_bucket > 1")
    buckets = sizes.join(shared.select("core", "fewest"), "core")
    return runs.join(buckets, ["core", "whole"]).select(
        *runs.columns, (F.col("n") > 1).alias("repeated"), ((F.col("fewest") == 1) & (copy == F.col("kept_copy"))).alias("undecided")
    )


@F.arrow_udf(ArrayType(BinaryType()))
def _texts_of(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The bytes of each run of a text."""
    return pa.array([
        [text[r["start"] : r["start"] + r["windows"] + WINDOW - 1] for r in of]
        for text, of in zip(texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist())
    ], pa.list_(pa.binary()))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """key, start, windows: runs of so many windows, from byte `start` on, that also start elsewhere.

    `docs` has a unique `key` and `text`.
    """
    place = ["start", "windows", "back"]
    judged = stored(_judged(stored(_with_runs(docs), "text-runs")).select("key", *place, "repeated", "undecided"), "judged-runs")
    found = judged.filter("repeated").select("key", "start", "windows")
    undecided = judged.filter("undecided").groupBy("key").agg(F.collect_list(F.struct(*place)).alias("runs"))
    with_text = docs.select("key", "text").join(undecided, "key").select("key", "runs", _texts_of("text", "runs").alias("text"))
    runs = with_text.select("key", F.inline(F.arrays_zip("runs", "text"))).select("key", "runs.*", "text")
    for size in SPLITS:
        judged = stored(_judged(stored(_split(runs, size), "split-runs")).select("key", *place, "text", "repeated", "undecided"), "judged-runs")
        found = found.union(judged.filter("repeated").select("key", "start", "windows"))
        runs = judged.filter("undecided")
    return found


def cut(text: bytes, starts: np.ndarray, windows: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the given runs, and how many separate pieces went."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows + WINDOW - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])


@F.arrow_udf(StructType([*(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())]))
def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows, bounds = [], np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(runs), 0).to_numpy()))
    starts, windows = (runs.flatten().field(name).to_numpy() for name in ("start", "windows"))
    for text, begin, end in zip(texts.cast(pa.large_binary()).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
        text = text or b""
        kept, pieces = cut(text, starts[begin:end], windows[begin:end]) if end > begin else (text, 0)
        rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": pieces, "kept": kept})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows with `left`: bytes of the text, bytes and pieces removed, and the bytes kept, which may cut a character."""
    found = repeated_runs(docs).groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return docs.join(found, "key", "left").select(*docs.columns, _without("text", "runs").alias("left"))
