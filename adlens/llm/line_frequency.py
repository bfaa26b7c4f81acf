"""Quality rules: word and repetition limits per text, and boilerplate lines per host.

A line is boilerplate when many different documents of one host carry it. Copies of
one document are not different documents: near copies form a group, and a line's
groups are counted, not its documents. Boilerplate lines are removed, and a document
that little is left of is rejected.

Lines are compared by a 64-bit hash of their words, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.columns import free_names
from adlens.llm.minhash import copy_groups, sketch_id, sketches
from adlens.llm.text_arrays import RunHashes, TextBatch, first_of_each, marked, text_batches
from adlens.workspace import cut_lineage, run_dir

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WINDOW = 8

_PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "sketch binary, lines array<long>, line_words array<int>"
)


@dataclass(frozen=True)
class Limits:
    """When a text fails, and when a line is boilerplate.

    ``max_line_docs``: different documents of one host that may carry a line.
    ``min_alike``: least share of word pairs that near copies have in common.
    ``min_left``: least share of a document's words outside boilerplate lines.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_docs: int = 20
    min_alike: float = 0.6
    min_left: float = 0.3


def _repeated_words(b: TextBatch, words: np.ndarray) -> np.ndarray:
    """Per text: words inside windows of 8 words that occur at least twice in it."""
    text = np.repeat(np.arange(b.n), b.n_words)
    start = np.flatnonzero(np.arange(len(words)) + _WINDOW <= b.word_offsets[1:][text])
    _, inverse, counts = np.unique(
        marked(RunHashes(words)(start, start + _WINDOW), text[start]), return_inverse=True, return_counts=True
    )
    twice = start[counts[inverse] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + _WINDOW, -1)
    return np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=b.n)


def _line_hashes(b: TextBatch) -> tuple[np.ndarray, ...]:
    """Of lines with a word: byte bounds, text, normalised hash and number of words."""
    start, end, text = b.lines()
    first, last = np.searchsorted(b.starts, start), np.searchsorted(b.starts, end)
    full = last > first
    start, end, text, first, last = (x[full] for x in (start, end, text, first, last))
    return start, end, text, RunHashes(b.word_hashes(lower=True))(first, last), last - first


def profile_texts(texts: list[bytes]) -> pd.DataFrame:
    """Counts, sketch and distinct lines of each text."""
    b = TextBatch(texts)
    words = b.word_hashes()
    in_word = np.zeros(len(b.data) + 1, np.int8)
    in_word[b.starts] = 1
    in_word[b.ends] = -1
    inside = np.cumsum(in_word[:-1], dtype=np.int8).view(bool)
    start, end, text, hashes, n = _line_hashes(b)
    earlier = ~first_of_each(marked(b.byte_runs()(start, end), text))
    _, at, which = np.unique(marked(hashes, text), return_index=True, return_inverse=True)
    weight = np.bincount(which, n, len(at)).astype(np.int32)
    order = np.argsort(text[at], kind="stable")
    cuts = np.searchsorted(text[at][order], np.arange(1, b.n))
    return pd.DataFrame({
        "n_words": b.n_words,
        "word_chars": b.per_text(inside & ((b.data & 0xC0) != 0x80)),
        "n_symbols": b.per_text(_SYMBOLS[b.data]),
        "n_dup_lines": np.bincount(text[earlier], minlength=b.n),
        "n_repeat_words": _repeated_words(b, words),
        "sketch": sketches(b, b.word_hashes(lower=True)),
        "lines": np.split(hashes[at][order].view(np.int64), cuts),
        "line_words": np.split(weight[order], cuts),
    })


def text_profile(text: Column) -> Column:
    """``profile_texts`` of a column, as a struct; a null text is empty."""

    @F.pandas_udf(_PROFILE)
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.concat([profile_texts(held) for _, _, held in text_batches(texts)])

    return run(text)


def frequent_lines(profiles: DataFrame, limits: Limits, folder: str) -> DataFrame:
    """``host, line``: lines in more than ``max_line_docs`` documents of a host, near copies counted once."""
    groups = cut_lineage(copy_groups(profiles.select("sketch"), limits.min_alike, folder), folder)
    return (
        profiles.select("host", "lines", sketch_id(F.col("sketch")).alias("id"))
        .join(groups, "id", "left")
        .select("host", F.coalesce("component", "id").alias("document"), F.explode("lines").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > limits.max_line_docs)
        .select("host", "line")
    )


def _version(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> Column:
    """A hash that tells rows apart, repeated ids included; equal rows share it and their verdict."""
    return F.xxhash64(F.col(id_col), F.col(host_col), F.col(text_col))


def judge(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``boilerplate`` (hashes of lines to remove) and ``kept``.

    ``version`` identifies the row. A null text is empty and fails; documents
    without a host count as one host. Other columns of ``docs`` are ignored.
    """
    folder = run_dir(docs.sparkSession, "line_frequency")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit("")).alias("host"),
        _version(docs, id_col, text_col, host_col).alias("version"),
        text_profile(F.col(text_col)).alias("p"),
    )
    profiles = cut_lineage(rows.select("doc_id", "host", "version", "p.*"), folder)
    frequent = cut_lineage(frequent_lines(profiles, limits, folder), folder)
    carried = profiles.select("version", "n_words", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    removed = (
        carried.select("version", "n_words", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
        .join(frequent, ["host", "line"])
        # Equal rows fall into one group; each line counts once there.
        .groupBy("version", "n_words")
        .agg(F.collect_set(F.struct("line", "words")).alias("found"))
        .select("version", "n_words", F.col("found.line").alias("boilerplate"),
                F.aggregate("found.words", F.lit(0), lambda a, x: a + x).alias("removed"))
    )
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (
        profiles.drop("lines", "line_words", "sketch", "host")
        .join(cut_lineage(removed, folder), ["version", "n_words"], "left")
        .select(
            "doc_id", "version", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), "boilerplate",
            (~failed & (left >= limits.min_left * F.col("n_words"))).alias("kept"),
        )
    )


def clean(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, without their boilerplate lines. Columns stay as they are."""
    version, lines = free_names(docs, "version", "boilerplate")
    verdicts = (
        judge(docs, limits, id_col, text_col, host_col)
        .where("kept")
        .groupBy(F.col("version").alias(version))
        .agg(F.first("boilerplate").alias(lines))
    )
    stored = cut_lineage(verdicts, run_dir(docs.sparkSession, "line_frequency"))
    kept = docs.withColumn(version, _version(docs, id_col, text_col, host_col)).join(stored, version)
    return kept.withColumn(text_col, without_lines(F.col(text_col), F.col(lines))).select(docs.columns)


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without lines whose hash is in ``hashes``; unchanged if either is null."""

    @F.pandas_udf("string")
    def run(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, unwanted in parts:
            out = []
            for t, drop in zip(texts, unwanted, strict=True):
                if t is None or drop is None:
                    out.append(t)
                    continue
                b = TextBatch([t.encode("utf-8", "surrogatepass")])
                start, _, _, hashed, _ = _line_hashes(b)
                gone = set(start[np.isin(hashed.view(np.int64), drop)].tolist())
                at, _, _ = b.lines()
                lines = t.split("\n")
                out.append("\n".join(x for x, s in zip(lines, at.tolist(), strict=True) if s not in gone))
            yield pd.Series(out, dtype=object)

    return run(text, hashes)
