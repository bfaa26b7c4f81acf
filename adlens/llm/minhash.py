"""Groups of near copies by MinHash sketches of word pairs.

A sketch has one byte for each of 128 hash functions: part of the smallest hash among
the text's pairs of neighbouring words. The share of equal bytes estimates the share of
pairs that two texts have in common, however many texts there are.

Texts whose sketches agree on a whole band of bytes are candidates. Each is compared with
the band's smallest member by the full sketch, so the work grows with the texts, not with
their pairs, and texts that only share a long passage are not linked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_arrays import RunHashes, TextBatch
from adlens.operators.graph import connected_components
from adlens.workspace import cut_lineage

_HASHES = 128
_BAND = 4  # of sketches that agree on 60% of their bytes, 98% agree on one of the 32 bands
_FACTORS, _SHIFTS = np.random.default_rng(7).integers(0, 2**32, (2, _HASHES), dtype=np.uint32)
_FACTORS |= np.uint32(1)


def sketches(b: TextBatch, words: np.ndarray) -> list[bytes]:
    """The sketch of each text, given the hashes of its words; the last word also counts alone."""
    out = np.zeros((b.n, _HASHES), np.uint8)
    some = b.n_words > 0
    if some.any():
        at = np.arange(len(words))
        pairs = RunHashes(words)(at, np.minimum(at + 2, np.repeat(b.word_offsets[1:], b.n_words))).astype(np.uint32)
        first = b.word_offsets[:-1][some]
        for i in range(_HASHES):
            out[some, i] = np.minimum.reduceat(pairs * _FACTORS[i] + _SHIFTS[i], first).astype(np.uint8)
    return [row.tobytes() for row in out]


def _agreement(a: str, b: str) -> Column:
    """The share of equal bytes of two sketches."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _HASHES) for x in (a, b))
        return pd.Series((left == right).mean(axis=1))

    return run(a, b)


def sketch_id(sketch: Column) -> Column:
    return F.xxhash64(sketch)


def copy_groups(texts: DataFrame, least: float, folder: str) -> DataFrame:
    """``id, component``: the group of every sketch in ``texts`` that has near copies, by ``sketch_id``.

    Sketches that agree on a share of at least ``least`` are linked, and linked ones form a group.
    """
    # Equal sketches are one vertex, so exact copies cost nothing from here on.
    vertices = cut_lineage(texts.groupBy(sketch_id(F.col("sketch")).alias("id")).agg(F.first("sketch").alias("sketch")), folder)
    bands = F.array(*[F.xxhash64(F.lit(at), F.substring("sketch", at + 1, _BAND)) for at in range(0, _HASHES, _BAND)])
    keyed = vertices.select("id", F.explode(bands).alias("band"))
    hubs = cut_lineage(
        keyed.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), folder)
    pairs = cut_lineage(keyed.join(hubs, "band").where("id != hub").select("id", "hub").distinct(), folder)
    both = pairs.join(vertices, "id").join(vertices.select(F.col("id").alias("hub"), F.col("sketch").alias("other")), "hub")
    links = both.where(_agreement("sketch", "other") >= least)
    return connected_components(links.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
