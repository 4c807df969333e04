"""Which tokens of two tokenizers cover the same text: groups, overlapping tokens, and how often ids meet.

A byte-level BPE (A) and a sentence-piece model (B) cut the same bytes at
different places. Merging the two sorted lists of token ends shows which tokens
overlap, and cuts them into groups where both end together. The merge path of a
block of documents is cut at evenly spaced diagonals, each placed by a binary
search, so that pieces of equal work merge independently; an end of A just
before a piece and its twin in B just after it are stitched together.

Links between tokens are counted per pair of ids over the whole corpus. A block
carries its distinct pairs and how often each document has them, so that only
these, never single links, are exchanged with the corpus counts.

Defined results for odd input: null and empty texts, and texts that B does not
give back byte by byte, have no tokens, so zeros and an empty group text;
repeated rows and ids each give their own row; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from waypoint.llm.bpe import SPLIT_PATTERN
from waypoint.llm.text import byte_blocks
from waypoint.sources.tables import stored

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Documents are aligned in blocks of about so many bytes; a longer document is a block of its own.
BLOCK_BYTES = 2_000_000
# Merge steps of one piece.
PIECE_STEPS = 1 << 16
# The fast encoder's split pattern overflows its stack on longer runs of white space.
LONG_SPACE = 10_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for U+0100 and up.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteTokens:
    """Byte-level BPE ids, with the bytes of each."""

    def __init__(self, model: bytes):
        parts, letters = json.loads(model)["model"], byte_letters()
        by_id = sorted((i, bytes(letters[c] for c in token)) for token, i in parts["vocab"].items())
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["merges"]]
        if [parts["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the vocabulary's ids do not follow its merges")
        ranks = {token: i for i, token in by_id if i < 256 + len(merged)}
        self.bytes = [token for _, token in by_id]
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._model = model

    @functools.cached_property
    def _whole(self) -> tokenizers.Tokenizer:
        """The slower encoder, loaded when a text needs it."""
        whole = tokenizers.Tokenizer.from_buffer(self._model)
        whole.encode_special_tokens = True
        return whole

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.int64)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """Sentence-piece ids, with the bytes of each; the model puts a space before every text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        as_byte = lambda i: bytes([int(self._model.id_to_piece(i)[3:5], 16)])
        self.bytes = [as_byte(i) if self._model.is_byte(i) else self._model.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


def path_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted `a` and of the sorted `b` lie before every `steps`-th place of their merged order.

    Equal values of `a` go first. One binary search per diagonal, all at once.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        a_first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low, high = np.where(searching & a_first, middle + 1, low), np.where(searching & ~a_first, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens that end at `a` and those that end at `b`, and which ends the two share.

    Both lists are sorted, without repeats, and have the same last end. Returns the
    positions in a and in b of each link, and for each list whether its ends are shared.
    """
    shared_a, shared_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    of_a, of_b = [np.array([], np.int64)], [np.array([], np.int64)]
    i_cuts, j_cuts = (cut.tolist() for cut in path_cuts(a, b, steps)) if len(a) else ([], [])
    for i, i_end, j, j_end in zip(i_cuts, i_cuts[1:], j_cuts, j_cuts[1:]):
        ends_a, ends_b = a[i:i_end], b[j:j_end]
        # The token of the other list that covers the byte before each end.
        over_a, over_b = j + np.searchsorted(ends_b, ends_a), i + np.searchsorted(ends_a, ends_b)
        shared_a[i:i_end] = b[over_a] == ends_a
        shared_b[j:j_end] = a[np.minimum(over_b, len(a) - 1)] == ends_b
        if i and j < j_end and a[i - 1] == b[j]:
            shared_b[j] = True  # its twin ended the piece before
        alone = ~shared_b[j:j_end]
        of_a += [np.arange(i, i_end), over_b[alone]]
        of_b += [over_a, np.arange(j, j_end)[alone]]
    return np.concatenate(of_a), np.concatenate(of_b), shared_a, shared_b


def _id_letters(size: int) -> np.ndarray:
    """The decimal digits of each id, then zero bytes, of which the last gives room for a separator."""
    width = len(str(size - 1)) + 1
    return np.frombuffer(np.arange(size).astype(f"S{width}").tobytes(), np.uint8).reshape(size, width)


class Aligner:
    """Aligns blocks of texts with one pair of models."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_model), PieceTokens(piece_model)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side.bytes], np.int64) for side in (self.a, self.b))
        self.letters = _id_letters(max(len(self.a_sizes), len(self.b_sizes)))

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both models, or None if they don't cover the same bytes."""
        if not text:
            return None
        pieces = self.b.encode(text)
        if b"".join([self.b.bytes[i] for i in pieces]) != f" {text}".encode():
            return None
        return self.a.encode(f" {text}"), np.array(pieces, np.int64)

    def align(self, texts: list[str | None], hashed: bool) -> dict:
        """Counts and group text of each text, the block's distinct id pairs, and how often each text links them."""
        found = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([0 if f is None else len(f[side]) for f in found], np.int64) for side in (0, 1))
        none = np.array([], np.int64)
        a, b = (np.concatenate([none, *(f[side] for f in found if f is not None)]) for side in (0, 1))
        at_a, at_b, shared_a, shared_b = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        doc = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(doc[shared_a], minlength=len(texts))
        pairs, pair_at, total = np.unique(a[at_a] * len(self.b_sizes) + b[at_b], return_inverse=True, return_counts=True)
        per_doc, times = np.unique(doc[at_a] * max(len(pairs), 1) + pair_at, return_counts=True)
        bounds = np.searchsorted(per_doc, np.arange(len(texts) + 1) * max(len(pairs), 1))
        links = np.stack([per_doc % max(len(pairs), 1), times]).astype(np.int32)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups,
            "groups": self._groups(a, b, shared_a, shared_b, n_a, n_b, hashed),
            "pairs": pairs, "totals": total, "bounds": bounds, "links": links,
        }

    def _groups(self, a, b, shared_a, shared_b, n_a, n_b, hashed: bool) -> list[str]:
        """The groups of each text as `a1,a2|b1;a3|b2,b3`, or the SHA-256 of that."""
        ended_a, ended_b = np.cumsum(shared_a), np.cumsum(shared_b)
        # A group's tokens of A come first, so each token moves behind the other side's earlier ones.
        after_b = np.append(0, np.flatnonzero(shared_b) + 1)
        after_a = np.flatnonzero(shared_a) + 1
        letters = np.empty((len(a) + len(b), self.letters.shape[1]), np.uint8)
        for ids, shared, place, mark in (
            (a, shared_a, np.arange(len(a)) + after_b[ended_a - shared_a], b"|"),
            (b, shared_b, np.arange(len(b)) + (after_a[ended_b - shared_b] if len(b) else 0), b";"),
        ):
            rows = self.letters[ids]
            rows[:, -1] = np.where(shared, mark[0], b","[0])
            letters[place] = rows
        ends = np.cumsum(np.count_nonzero(letters, axis=1))
        joined = letters[letters > 0].tobytes()
        ends = np.append(0, ends)[np.append(0, np.cumsum(n_a + n_b))].tolist()
        texts = [joined[begin : end - 1] if end > begin else b"" for begin, end in zip(ends, ends[1:])]
        return [(hashlib.sha256(t).hexdigest() if hashed and t else t.decode()) for t in texts]


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two model files of a folder, by default the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in (BYTE_BPE_FILE, PIECE_FILE))


def _aligned_blocks(docs: DataFrame, spark: SparkSession, hashed: bool, models: tuple[bytes, bytes]) -> DataFrame:
    shared, ready = spark.sparkContext.broadcast(models), []
    numbers = ArrayType(LongType())
    schema = StructType([
        StructField("block", StringType()), StructField("ids", ArrayType(docs.schema["doc_id"].dataType)),
        *(StructField(c, numbers) for c in COUNTS), StructField("groups", ArrayType(StringType())),
        StructField("pairs", numbers), StructField("totals", numbers), StructField("bounds", numbers), StructField("links", BinaryType()),
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in byte_blocks(batches, BLOCK_BYTES):
            if not ready:
                ready.append(Aligner(*shared.value))
            found = ready[0].align(block["text"].to_pylist(), hashed)
            found["links"] = zstandard.compress(found["links"].tobytes(), 1)
            row = {"block": uuid.uuid4().hex, "ids": block["doc_id"]} | found
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) if isinstance(v, (str, bytes)) else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v, pa.string() if k == "groups" else pa.int64())) for k, v in row.items()],
                names=list(row),
            )

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def align(docs: DataFrame, hashed: bool = False, folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum of every document.

    A link's count is how many links of the corpus join the same two ids.
    `count_sum` adds them up; `n_best` counts the links whose A id is the one
    that their B id meets most often. `hashed` gives the SHA-256 of the groups' text.
    """
    spark, models = docs.sparkSession, read_models(folder)
    blocks = stored(_aligned_blocks(docs, spark, hashed, models), "aligned-blocks")
    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=models[1]).get_piece_size()
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("at", "pair")).select("block", "at", "pair.*")
    counts = stored(held.groupBy("pairs").agg(F.sum("totals").alias("count")), "token-pairs")
    # One row per id of B, at most as many as its vocabulary has.
    best = counts.groupBy((F.col("pairs") % n_pieces).alias("b")).agg(F.max("count").alias("most"))
    judged = counts.join(F.broadcast(best), F.col("pairs") % n_pieces == F.col("b")).select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    looked_up = held.join(judged, "pairs").select(F.col("block").alias("of"), "at", "count", "best")

    result = StructType([
        docs.schema["doc_id"], *(StructField(c, LongType()) for c in COUNTS),
        StructField("groups", StringType()), StructField("n_best", LongType()), StructField("count_sum", LongType()),
    ])

    def add_up(block: pa.Table, pairs: pa.Table) -> pa.Table:
        row = {name: block[name].combine_chunks()[0] for name in block.column_names}
        at = pairs["at"].to_numpy()
        count, best = np.zeros((2, len(at)), np.int64)
        count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        held_at, times = np.frombuffer(zstandard.decompress(row["links"].as_py()), np.int32).reshape(2, -1)
        bounds = row["bounds"].values.to_numpy()
        sums = [np.append(0, np.cumsum(times * of[held_at]))[bounds] for of in (best, count)]
        columns = [row["ids"].values, *(row[c].values for c in COUNTS), row["groups"].values, *(pa.array(np.diff(s)) for s in sums)]
        return pa.Table.from_arrays(columns, names=result.names)

    with_links = blocks.drop("pairs", "totals").groupBy("block").cogroup(looked_up.groupBy("of"))
    return with_links.applyInArrow(add_up, result)
