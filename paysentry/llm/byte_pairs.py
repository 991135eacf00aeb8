"""Byte-level BPE encoding and decoding by a table of ranks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from paysentry.llm.pieces import split

#: Encoded pieces that a Python worker remembers at most.
REMEMBERED = 200_000
#: Texts that are encoded or decoded at a time.
ROWS = 200
#: Pieces up to this length are merged by going over all pairs each time.
SHORT_PIECE = 100
NO_RANK = 1 << 60


def merge_pairs(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """Merge neighbouring parts of ``piece``, lowest rank and then leftmost first,
    until no pair has a rank."""
    if len(piece) > SHORT_PIECE:
        return _merge_long(piece, rank)
    parts = [piece[i: i + 1] for i in range(len(piece))]
    ranks = [NO_RANK if (r := rank(a, b)) is None else r for a, b in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) != NO_RANK:
        at = ranks.index(least)
        parts[at] += parts.pop(at + 1)
        del ranks[at]
        if at:
            ranks[at - 1] = NO_RANK if (r := rank(parts[at - 1], parts[at])) is None else r
        if at < len(ranks):
            ranks[at] = NO_RANK if (r := rank(parts[at], parts[at + 1])) is None else r
    return parts


def _merge_long(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """The same with a queue of pairs, in time n log n for any length."""
    size = len(piece)
    end, before, queue = list(range(1, size + 1)), list(range(-1, size - 1)), []

    def offer(a: int, b: int) -> None:
        if (r := rank(piece[a:b], piece[b: end[b]])) is not None:
            heappush(queue, (r, a, b, end[b]))

    for i in range(size - 1):
        offer(i, i + 1)
    while queue:
        _, a, b, c = heappop(queue)
        if end[a] != b or end[b] != c:
            continue  # one of the parts has been merged since
        end[a], end[b] = c, 0
        if c < size:
            before[c] = a
            offer(a, c)
        if before[a] >= 0:
            offer(before[a], a)
    parts, at = [], 0
    while at < size:
        parts.append(piece[at: end[at]])
        at = end[at]
    return parts


class BytePairs:
    """A vocabulary of byte strings by rank, one per line: base64, space, rank."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token}
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.remembered: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        data, ranks = piece.encode("utf-8", "surrogatepass"), self.ranks
        parts = [data] if data in ranks else merge_pairs(data, lambda a, b: ranks.get(a + b))
        return np.array([ranks[part] for part in parts], np.int32).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The token ids of each text, and where in its UTF-8 bytes each token ends."""
        found: list[list[bytes]] = [[] for _ in texts]
        for number, pieces in split(texts):
            known = self.remembered
            if len(known) > REMEMBERED:
                known.clear()
            for piece in set(pieces).difference(known):
                known[piece] = self._encode_piece(piece)
            found[number].append(b"".join(map(known.__getitem__, pieces)))
        ids = [np.frombuffer(b"".join(parts), np.int32) for parts in found]
        return ids, [np.cumsum(self.lengths[own], dtype=np.int32) for own in ids]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of tokens ``ids`` that end at ``ends``."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shifts = self.firsts[ids] - (ends - lengths)
        return self.bytes[np.repeat(shifts, lengths) + np.arange(ends[-1])].tobytes()


_BUILT: dict[str, object] = {}


class Vocabulary:
    """A tokenizer file read once and sent to every executor, where each Python
    worker builds its tables once. Files are a few megabytes at most."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], object]):
        with open(path, "rb") as file:
            content = file.read()
        self.name, self.build = hashlib.sha256(content).hexdigest(), build
        self.content = spark.sparkContext.broadcast(content)

    def tables(self) -> object:
        if self.name not in _BUILT:
            _BUILT[self.name] = self.build(self.content.value)
        return _BUILT[self.name]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32))


def _with_columns(df: DataFrame, added: dict[str, str], make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with columns that ``make`` gives for a few rows at a time, so that a
    worker never holds the tokens of a whole batch. Columns of these names are replaced."""
    df = df.drop(*added)
    names = [*df.columns, *added]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*rows.columns, *make(rows)], names=names)

    schema = StructType(df.schema.fields + [StructField(n, _parse_datatype_string(t)) for n, t in added.items()])
    return df.mapInArrow(work, schema)


def with_tokens(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``documents`` with column ``text`` as tokens of the rank file at ``ranks_path``:
    ``token_ids``, and ``token_ends``, the byte offsets in the text at which they end.
    NULL and empty texts have no tokens."""
    vocabulary = Vocabulary(documents.sparkSession, ranks_path, BytePairs)

    def encode(rows: pa.RecordBatch) -> list[pa.Array]:
        return [_lists(found) for found in vocabulary.tables().encode([t or "" for t in rows.column(text).to_pylist()])]

    return _with_columns(documents, {"token_ids": "array<int>", "token_ends": "array<int>"}, encode)


def with_decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` and ``token_ends`` stand
    for: the UTF-8 text again. NULL has no bytes."""
    vocabulary = Vocabulary(tokens.sparkSession, ranks_path, BytePairs)

    def decode(rows: pa.RecordBatch) -> list[pa.Array]:
        arrays = lambda name: [np.asarray(v.values) if v.is_valid else np.empty(0, np.int32) for v in rows.column(name)]
        return [pa.array(map(vocabulary.tables().decode, arrays("token_ids"), arrays("token_ends")), pa.binary())]

    return _with_columns(tokens, {"decoded": "binary"}, decode)
