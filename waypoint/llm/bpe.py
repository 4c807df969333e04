"""Byte-level BPE encoding and decoding by replaying the vocabulary's merges over a block of distinct pieces.

Texts are cut into pieces by the vocabulary's split pattern. Equal pieces have
equal tokens, so each distinct piece of a task is encoded once. For those, an
inverted index maps every mergeable token pair to the positions that hold it;
merges are applied in rank order to all positions at once, and each one
touches only its two neighbours' index entries.

Defined results for odd input: null and empty texts have no tokens; special
tokens are ordinary text; repeated rows get equal tokens. Memory per task: one
batch of texts, and a bounded number of encoded units.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A Python worker forgets what it has encoded before a new block once it holds more units or more letters than this.
CACHED_UNITS = 600_000
CACHED_LETTERS = 32_000_000
# Texts are encoded in blocks of about so many bytes.
BLOCK_BYTES = 8_000_000
# A space before white space or the end of the text, as the split pattern sees it.
SPACE_BEFORE_SPACE = r" ([\t-\r\x{85}\p{Z}]|$)"
# Pieces of more bytes are encoded one by one.
LONG_PIECE = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes blocks of distinct pieces with one vocabulary: always the lowest-ranked pair next, leftmost first.

    A merge can bring up a pair of lower rank, which then goes before the
    piece's other pairs of the same rank. So each step of a rank merges one
    pair per piece and puts the piece's other pairs back into the index.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = max(ranks.values()) + 1  # rank of pairs that don't merge, and the token beyond a piece's ends
        # What two neighbouring tokens merge into: any cut of a token into two tokens.
        cuts = sorted(
            (ranks[token[:cut]] * self.none + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.merged = np.array([*cuts, (1 << 62, self.none)], np.int64).T.copy()
        self.rank_of = dict(cuts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.none + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[at] == wanted) & (right < self.none), self.merged[at], self.none)

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Token ids of each piece as 32-bit integers; pieces of up to `LONG_PIECE` bytes."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        n = int(ends[-1]) if len(pieces) else 0
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], self.none)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = before[ends - lengths] = after[n] = n  # position n stands for no neighbour
        rank_at = self._ranks(token, token[after])
        order = np.argsort(rank_at, kind="stable").astype(np.int32)
        found, begins = np.unique(rank_at[order], return_index=True)
        index = {rank: [part] for rank, part in zip(found.tolist(), np.split(order, begins[1:])) if rank < self.none}
        waiting = sorted(index)
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[rank_at[at] == rank]  # others have lost a token to an earlier merge
            again = np.zeros(len(at), bool)
            np.equal(piece[at[1:]], piece[at[:-1]], out=again[1:])
            if again.any():
                index[rank] = [at[again]]
                heapq.heappush(waiting, rank)
                at = at[~again]
            gone, left = after[at], before[at]
            token[at], token[gone], rank_at[gone] = rank, -1, self.none
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([left[left < n], at])
            rank_at[touched] = ranks = self._ranks(token[touched], token[after[touched]])
            merging = np.argsort(ranks)[: np.count_nonzero(ranks < self.none)]
            touched, ranks = touched[merging], ranks[merging]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else []
            for new, begin, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if new not in index:
                    index[new] = []
                    heapq.heappush(waiting, new)
                index[new].append(touched[begin:end])
        kept = token[:n] >= 0
        ids = token[:n][kept].astype("<i4").tobytes()
        stops = (4 * np.append(0, np.cumsum(kept))[ends]).tolist()
        return [ids[begin:stop] for begin, stop in zip([0, *stops], stops)]

    def encode_long(self, piece: bytes) -> bytes:
        """The same for one piece of any length: merges wait in a heap, by rank and position."""
        token = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n, get = len(token), self.rank_of.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(rank, i) for i in range(n - 1) if (rank := get(token[i] * self.none + token[i + 1])) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            gone = after[at]
            if token[at] < 0 or gone == n or get(token[at] * self.none + token[gone]) != rank:
                continue
            token[at], token[gone], after[at] = rank, -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n and (new := get(token[left] * self.none + token[after[left]])) is not None:
                    heapq.heappush(waiting, (new, left))
        return np.array([t for t in token if t >= 0], "<i4").tobytes()


class TextEncoder:
    """Numbers the distinct units of a block of texts, encodes the new ones together and puts their ids in place.

    A unit is a run of pieces that starts with a space before a character other
    than white space, where the split pattern always starts a new piece. Arrow
    cuts texts into units and finds the distinct ones.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        # Units by the text after their space. One without a space has a space put before it, which no other has.
        self.unit: dict[str, int] = defaultdict(itertools.count().__next__)
        self.piece: dict[str, int] = defaultdict(itertools.count().__next__)
        self.letters = 0
        self.unit_ids = self.piece_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        begins = [*np.unique(sizes, return_index=True)[1].tolist(), len(texts)]
        blocks = [self._encode_block(pc.fill_null(texts[i:j], "")) for i, j in zip(begins, begins[1:])]
        # A worker that waits for its next task holds no memory but what it has encoded.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        if len(self.unit) > CACHED_UNITS or self.letters > CACHED_LETTERS:
            self._forget()
        known = len(self.unit)
        numbers, bounds = self._units(texts)
        self._learn(list(itertools.islice(self.unit, known, None)))
        bounds, ids = _joined(self.unit_ids, numbers, bounds)
        values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]) // 4, [None, ids])
        return pa.ListArray.from_arrays(pa.array(bounds // 4, pa.int32()), values)

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the units of all texts in order, and where each text's begin and end."""
        parts = pc.split_pattern(texts, " ")
        found = parts.flatten().dictionary_encode()
        numbers = _numbers(self.unit, found.dictionary.to_pylist())[found.indices.to_numpy()]
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # No space comes before a text's first part.
        numbers[bounds[:-1]] = _numbers(self.unit, [f" {part}" for part in pc.list_element(parts, 0).to_pylist()])
        # Texts with white space after a space can't be cut at every space: one unit takes the whole text.
        for n in np.nonzero(pc.match_substring_regex(texts, SPACE_BEFORE_SPACE).to_numpy(zero_copy_only=False))[0].tolist():
            numbers[bounds[n] : bounds[n + 1]] = self.unit[" "]
            numbers[bounds[n]] = self.unit[f" {texts[n]}"]
        return numbers, bounds

    def _learn(self, units: list[str]) -> None:
        """Splits new units into pieces and joins the ids of these."""
        self.letters += sum(map(len, units))
        # Where a space before another character begins each unit, all can be split as one text.
        alone = np.fromiter((not u or u[0].isspace() for u in units), bool, len(units))
        in_row = [units[n] for n in np.flatnonzero(~alone).tolist()]
        pieces = self.split("".join(f" {u}" for u in in_row))
        lengths, unit_lengths = (np.fromiter(map(len, of), np.int64, len(of)) for of in (pieces, in_row))
        ends = np.searchsorted(np.cumsum(lengths), np.cumsum(unit_lengths + 1)) + 1
        others = [self.split(u[1:] if u[:1] == " " else f" {u}") for u in map(units.__getitem__, np.flatnonzero(alone).tolist())]
        bounds = np.concatenate([[0], ends, len(pieces) + np.cumsum([len(found) for found in others], dtype=np.int64)])
        pieces.extend(itertools.chain.from_iterable(others))

        known = len(self.piece)
        numbers = _numbers(self.piece, pieces)
        self.piece_ids = pa.concat_arrays([self.piece_ids, self._encode_pieces(list(itertools.islice(self.piece, known, None)))])
        bounds, ids = _joined(self.piece_ids, numbers, bounds)
        learned = pa.Array.from_buffers(pa.large_binary(), len(units), [None, pa.py_buffer(bounds), ids])
        in_order = np.argsort(np.argsort(alone, kind="stable"))
        self.unit_ids = pa.concat_arrays([self.unit_ids, learned.take(pa.array(in_order))])

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        raw, rank_of = [piece.encode() for piece in pieces], self.replay.ranks.get
        ids = [None if (rank := rank_of(b)) is None else rank.to_bytes(4, "little") for b in raw]
        merging = [n for n, found in enumerate(ids) if found is None and len(raw[n]) <= LONG_PIECE]
        for n, found in zip(merging, self.replay.encode([raw[n] for n in merging])):
            ids[n] = found
        return pa.array([self.replay.encode_long(b) if found is None else found for b, found in zip(raw, ids)], pa.large_binary())


def _numbers(number: dict[str, int], of: list[str]) -> np.ndarray:
    return np.fromiter(map(number.__getitem__, of), np.int32, len(of))


def _joined(values: pa.Array, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """The numbered values end to end, and the bytes at which the given bounds between them lie."""
    placed = values.take(pa.array(numbers))
    return np.frombuffer(placed.buffers()[1], np.int64)[bounds], placed.buffers()[2]


def decode_tokens(tokens: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """The bytes of each list of token ids."""
    ids = tokens.flatten()
    lengths = np.append(0, pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))
    placed = vocabulary.take(ids)
    bounds = np.frombuffer(placed.buffers()[1], np.int64)[np.cumsum(lengths)]
    joined = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(bounds.tobytes()), placed.buffers()[2]])
    return joined.cast(pa.binary())


class Tokenizer:
    """Column functions for one vocabulary, whose ranks (a few MB, fixed) are broadcast once.

    `ranks_path` defaults to the many-language vocabulary in the folder named by TOKENIZER_DIR.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        self._ranks = spark.sparkContext.broadcast({"ranks": ranks})

    @property
    def encode(self) -> Callable[[Column], Column]:
        """Text to array of token ids."""
        shared = self._ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            # A Python worker keeps its copy of the broadcast value between tasks, and with it the encoded pieces.
            here = shared.value
            if "encoder" not in here:
                here["encoder"] = TextEncoder(here["ranks"])
            return here["encoder"].encode(texts)

        return encode

    @property
    def decode(self) -> Callable[[Column], Column]:
        """Array of token ids to the bytes they stand for; no bytes for null."""
        shared, ready = self._ranks, []

        @F.arrow_udf("binary")
        def decode(tokens: pa.Array) -> pa.Array:
            if not ready:
                by_id = {rank: token for token, rank in shared.value["ranks"].items()}
                ready.append(pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary()))
            return decode_tokens(tokens, ready[0])

        return decode
