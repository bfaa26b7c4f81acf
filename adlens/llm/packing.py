"""Packing tokenised documents into training sequences of fixed capacity.

The plan depends only on how many pieces there are of each length, so it is made
from a table with one row per length, whatever the size of the corpus. At most two
pieces longer than a third of the capacity fit into one sequence: the longest is
matched with the longest partner that fits. Shorter pieces then go, longest first,
to the sequence with the smallest gap that holds them.

The plan is a list of runs: pieces ``first .. first + count`` of one length go to as
many consecutive sequences, at one offset. Each piece finds its run by its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from adlens.llm.ordering import with_position
from adlens.workspace import cut_lineage, run_dir

CAPACITY = 2048
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=1)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoder; its ids are those of the file's vocabulary."""
    spec = json.loads(tokenizer_json)
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoded(enc: tiktoken.Encoding, text: str, end_id: int) -> np.ndarray:
    """The text's ids and ``end_id``.

    The pattern would exhaust its stack on a very long blank run, so texts are cut before
    such a run's last character. A word boundary is there anyway, and the ids stay the same.
    """
    cuts = [0, *(m.end() - 1 for m in _BLANKS.finditer(text) if m.end() < len(text)), len(text)]
    parts = [enc.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate([*parts, [end_id]]).astype("<u4")


def _pieces(ids: list[np.ndarray], capacity: int) -> tuple[np.ndarray, ...]:
    """Document, number, start and length of each piece. Only the first piece of a document may be short of capacity."""
    total = np.fromiter(map(len, ids), np.int64, len(ids))
    count = -(-total // capacity)
    doc = np.repeat(np.arange(len(ids)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    head = (total - (count - 1) * capacity)[doc]
    return doc, nth, np.where(nth == 0, 0, head + (nth - 1) * capacity), np.where(nth == 0, head, capacity)


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, tokens``: each document's ids and ``end_id``, cut where they exceed ``capacity``.

    ``tokens`` holds little-endian unsigned 32-bit ids. A null text is empty, so it is one piece of one token.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.select(id_col).schema[0].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(file.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                ids = [encoded(enc, t or "", end_id) for t in texts]
                doc, nth, start, length = _pieces(ids, capacity)
                tokens = [ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(nth, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    schema = StructType([
        StructField("doc_id", id_type), StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("tokens", BinaryType()),
    ])
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


class _Bins:
    """Sequences by the room left in them. Alike sequences form one group: ``(first, count)``."""

    def __init__(self, capacity: int):
        self.capacity, self.total = capacity, 0
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.open = np.zeros(capacity + 1, bool)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.placed = np.zeros(capacity + 1, np.int64)

    def _keep(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            self.groups[gap].append((first, count))
            self.open[gap] = True

    def _put(self, length: int, first: int, count: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), count, first, offset))
        self.placed[length] += count

    def start(self, lengths: list[int], count: int) -> None:
        """Open ``count`` sequences that each begin with pieces of these lengths."""
        offset = 0
        for n in lengths:
            self._put(n, self.total, count, offset)
            offset += n
        self._keep(self.capacity - offset, self.total, count)
        self.total += count

    def fill(self, length: int, count: int) -> int:
        """Put pieces into the smallest gaps that hold them; returns how many found none."""
        while count:
            gap = length + int(np.argmax(self.open[length:]))
            if not self.open[gap]:
                break
            first, n = self.groups[gap].pop()
            self.open[gap] = bool(self.groups[gap])
            used = min(n, count)
            self._put(length, first, used, self.capacity - gap)
            self._keep(gap, first + used, n - used)
            self._keep(gap - length, first, used)
            count -= used
        return count


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs ``(length, first rank, count, first sequence, offset)``, sorted by length and rank."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins, third = _Bins(capacity), capacity // 3
    for a in range(capacity, third, -1):
        partner = min(a, capacity - a)
        while left[a]:
            while partner > third and left[partner] < 1 + (partner == a):
                partner -= 1
            if partner <= third:
                bins.start([a], int(left[a]))
                left[a] = 0
            else:
                n = int(left[a] // 2 if partner == a else min(left[a], left[partner]))
                bins.start([a, partner], n)
                left[a] -= n
                left[partner] -= n
    for length in range(third, 0, -1):
        rest = bins.fill(length, int(left[length]))
        each = capacity // length
        if rest >= each:
            bins.start([length] * each, rest // each)
        if rest % each:
            bins.start([length] * (rest % each), 1)
    runs = np.array(bins.runs, np.int64).reshape(-1, 5)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _place(length: Column, rank: Column, runs: np.ndarray) -> Column:
    """Struct ``sequence_id, offset`` of the piece with this rank among those of its length."""
    order = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def run(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for n, r in parts:
            at = np.searchsorted(order, n.to_numpy() << 48 | r.to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": runs[at, 3] + r.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    return run(length, rank)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``; other columns are kept.

    Lengths run from 1 to ``capacity``. Repeated rows are packed as often as they occur.
    """
    folder = run_dir(pieces.sparkSession, "packing")
    mixed = F.xxhash64("doc_id", "piece")
    # Sorting reads its input twice, and the pieces may still have to be tokenised.
    placed = with_position(cut_lineage(pieces, folder), [F.col("length"), mixed], folder, "_rank")
    sizes = placed.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.min("_rank").alias("first")).collect()
    runs = plan_sequences({r["length"]: r["n"] for r in sizes}, capacity)
    if not len(runs):
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    first = np.zeros(capacity + 1, np.int64)
    for r in sizes:
        first[r["length"]] = r["first"]
    start = F.get(F.lit(first.tolist()), F.col("length").cast("int"))
    return placed.withColumn("_at", _place(F.col("length"), F.col("_rank") - start, runs)).select(
        *pieces.columns, "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, tokens``: the packed pieces' tokens joined in order, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.tokens", F.lit(b""), lambda a, x: F.concat(a, x)).alias("tokens"))
