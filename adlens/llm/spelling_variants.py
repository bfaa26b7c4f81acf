"""Grouping words that differ by one letter, such as a rare misspelling and the usual form.

Each word is taken apart into its edits: every letter deleted, and every letter replaced
by a later one of the alphabet. That finds each pair of near words from one of its ends.
Nearly all edits are no words. They are sorted out where they arise, by a Bloom filter of
the vocabulary that every task has: a block of 64 bits holds about two words, and each
word length has blocks of its own. Only edits that pass are shuffled, to a join with the
vocabulary that drops the false ones, so the result is exact.

The filter is sent in turns of at most 64 MB, enough for 16 million words each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage, run_dir

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_RUNS = r"[A-Za-zÀ-ÿ]+"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BITS = 6  # of a block, for each word
_MOST_BLOCKS = 1 << 23
_MOST_EDITS = 1 << 19  # hashed at a time


def vocabulary(texts: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters with A to Z lower-cased, of enough letters and occurrences. A null text has none."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select(F.explode(F.regexp_extract_all(lower, F.lit(_RUNS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_count)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _values(codes: np.ndarray) -> np.ndarray:
    return _mix(codes.astype(np.uint64) + np.uint64(1))


def _marks(h: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of word hashes, among the ``blocks`` blocks from ``first`` that words of their length have."""
    h = _mix(h)
    bits = np.zeros(h.shape, np.uint64)
    for i in range(_BITS):
        bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return (_mix(h) % np.uint64(blocks)).astype(np.int64) + first, bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, pd.Series]]:
    yield from words.groupby(words.str.len())


def _replaced(codes: np.ndarray, letters: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of words with one letter replaced by a later one: ``row, position, letter, hash``."""
    power, values = _powers(codes.shape[1]), _values(codes)
    whole = (values * power).sum(axis=1)
    for at in range(0, codes.shape[1], step := max(1, most // (len(codes) * len(letters)))):
        part = codes[:, at : at + step]
        row, position, letter = np.nonzero(letters > part[:, :, None])
        position += at
        yield row, position, letter, whole[row] + (_values(letters)[letter] - values[row, position]) * power[position]


def _deleted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words without one letter: ``row, position, hash``. Of equal letters in a row the last one goes."""
    n = codes.shape[1]
    terms = _values(codes) * _powers(n)
    sums = np.cumsum(terms, axis=1)
    row, position = np.nonzero(np.pad(codes[:, 1:] != codes[:, :-1], ((0, 0), (0, 1)), constant_values=True))
    back = np.uint64(pow(_BASE, -1, 2**64))
    return row, position, sums[row, position] - terms[row, position] + (sums[row, -1] - sums[row, position]) * back


def _edits_in(words: list[str], letters: str, blocks: dict[int, tuple[int, int]], held: np.ndarray, start: int) -> Iterator[tuple[int, str]]:
    """``(row, edit)`` for the edits of words of one length that pass the filter ``held``, whose first block is ``start``."""
    codes, n = _codes(words), len(words[0])
    alphabet = _codes(list(letters))[:, 0]

    def passing(length: int, h: np.ndarray) -> np.ndarray:
        if length not in blocks:
            return np.zeros(0, np.int64)
        block, bits = _marks(h, *blocks[length])
        inside = np.flatnonzero((block >= start) & (block < start + len(held)))
        return inside[held[block[inside] - start] & bits[inside] == bits[inside]]

    if n > 1:
        row, position, h = _deleted(codes)
        for i in passing(n - 1, h).tolist():
            word, at = words[row[i]], position[i]
            yield row[i], word[:at] + word[at + 1 :]
    for row, position, letter, h in _replaced(codes, alphabet, _MOST_EDITS):
        for i in passing(n, h).tolist():
            word, at = words[row[i]], position[i]
            yield row[i], word[:at] + letters[letter[i]] + word[at + 1 :]


def near_pairs(vocab: DataFrame, letters: str, folder: str) -> DataFrame:
    """``word, n, other, other_n``: pairs of ``vocab`` that differ by one inserted, deleted or replaced letter, each once.

    ``vocab`` is a stored table with different words made of ``letters``.
    """
    lengths = vocab.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()
    blocks, total = {}, 0
    for r in lengths:
        blocks[r["length"]] = total, r["count"] // 2 + 1
        total += r["count"] // 2 + 1

    def mark(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for n, words in _by_length(part["word"]):
                for at in range(0, len(words), step := max(1, _MOST_EDITS // n)):
                    codes = _codes(words.iloc[at : at + step].tolist())
                    block, bits = _marks((_values(codes) * _powers(n)).sum(axis=1), *blocks[n])
                    yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    marks = cut_lineage(vocab.select("word").mapInPandas(mark, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")), folder)

    def edits(start: int) -> DataFrame:
        most = min(_MOST_BLOCKS, total - start)
        rows = marks.where(F.col("block").between(start, start + most - 1)).toPandas()
        held = np.zeros(most, np.uint64)
        held[rows["block"] - start] = rows["bits"].to_numpy().view(np.uint64)
        sent = vocab.sparkSession.sparkContext.broadcast(held)

        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for n, words in _by_length(part["word"]):
                    for at in range(0, len(words), step := max(1, _MOST_EDITS // (n * len(letters)))):
                        some = words.iloc[at : at + step]
                        found = [*_edits_in(some.tolist(), letters, blocks, sent.value, start)]
                        if found:
                            row, edit = zip(*found, strict=True)
                            at_word = some.index[list(row)]
                            yield pd.DataFrame({"word": part["word"][at_word].to_numpy(), "n": part["n"][at_word].to_numpy(), "edit": edit})

        return cut_lineage(vocab.mapInPandas(run, "word string, n long, edit string"), folder)

    words = vocab.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = [edits(start) for start in range(0, total, _MOST_BLOCKS)] or [vocab.limit(0).withColumn("edit", F.col("word"))]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.join(words, F.col("edit") == F.col("other")).drop("edit")


def _with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """Adds ``root``: the end of the chain that starts at ``word`` and follows ``form``.

    Every pass doubles how far each word has come. A form is at least twice as frequent
    as its word, so chains have fewer than 64 words and six passes always reach the end.
    """
    reached = cut_lineage(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), folder)
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            break
        reached = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), folder)
    return forms.join(reached, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(vocab: DataFrame, letters: str = LETTERS, times: int = 2) -> DataFrame:
    """Each word of ``word, n`` with its usual form: the most frequent near word, if at least ``times`` as frequent.

    Of equally frequent near words the first in code-point order counts. Returns ``word, form, root, n,
    n_near, form_n``: ``root`` is reached by following forms to the last, and is the word itself if it has no
    form. Words must differ, and consist of ``letters``; null words are left out. An empty vocabulary gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    folder = run_dir(vocab.sparkSession, "spelling_variants")
    known = cut_lineage(vocab.where("word IS NOT NULL").select("word", F.col("n").cast("long")), folder)
    pairs = cut_lineage(near_pairs(known, letters, folder), folder)
    both = pairs.select("word", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    best = F.when(-F.col("best.col1") >= times * F.col("n"), F.col("best"))
    forms = cut_lineage(known.join(near, "word", "left").select(
        "word", best["other"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-best["col1"]).alias("form_n")), folder)
    return _with_roots(forms, folder).select("word", "form", "root", "n", "n_near", "form_n")
