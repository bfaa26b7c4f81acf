"""Near-duplicate groups by SimHash fingerprints of word shingles.

A fingerprint has 64 bits; a bit is set when more than half of the text's shingle
hashes have it set. Two fingerprints that differ in at most ``distance`` bits are
linked, and linked fingerprints form a group.

Candidates come from the pigeonhole principle. The 64 bits are cut into
``distance + spare`` blocks, so a close pair agrees on at least ``spare`` whole
blocks. Every choice of ``spare`` blocks is one join key; fingerprints that share a
key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adlens.llm.columns import free_names
from adlens.llm.text_arrays import encode
from adlens.operators.graph import connected_components
from adlens.workspace import cut_lineage, run_dir

_SLICE = 1 << 16  # shingles whose bits are counted at a time
_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        size = min(_SLICE, n - at)
        hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in islice(shingles, size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The text's fingerprint as a long. Shorter texts are one shingle; a text without words has fingerprint 0."""

    @F.pandas_udf("long")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            prints = np.fromiter((_fingerprint(encode(t), shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return run(text)


def _blocks(n: int) -> list[int]:
    """64 bits cut into ``n`` blocks of nearly equal width, as bit masks."""
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def block_masks(distance: int, spare: int) -> list[int]:
    """One mask per choice of ``spare`` among ``distance + spare`` blocks."""
    return [sum(c) for c in combinations(_blocks(distance + spare), spare)]


def _ball(mask: int, radius: int) -> list[tuple[int, int]]:
    """All changes of at most ``radius`` bits outside ``mask``, each with its number of bits."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [(r, sum(c)) for r in range(radius + 1) for c in combinations(free, r)]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``mask, key, print``: one row per fingerprint and choice of blocks."""
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)
    ])
    return prints.select("print", F.explode(keys).alias("k")).select("k.mask", "k.key", "print")


def _links_by_midpoint(members: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Links within large blocks, with as many rows as members, not as pairs.

    A pair within ``distance`` bits has a midpoint: near (``distance // 2`` bits or
    fewer) to one print and within the rest of the distance to the other. Every
    print around a midpoint is linked to the smallest print near it. All these links
    are within ``distance``, and they connect every close pair.
    """
    spark = members.sparkSession
    near = distance // 2
    steps = [(i, r, _signed(change)) for i, m in enumerate(masks) for r, change in _ball(m, distance - near)]
    around = members.join(F.broadcast(spark.createDataFrame(steps, "mask int, bits int, change long")), "mask").select(
        "mask", "key", "bits", "print", F.col("print").bitwiseXOR(F.col("change")).alias("midpoint")
    )
    spot = ["mask", "key", "midpoint"]
    hubs = around.where(F.col("bits") <= near).groupBy(*spot).agg(F.min("print").alias("dst"))
    links = around.join(hubs, spot).where(F.col("print") != F.col("dst"))
    return links.select(F.col("print").alias("src"), "dst").distinct()


def close_links(prints: DataFrame, distance: int, spare: int, large_block: int, folder: str) -> DataFrame:
    """``src, dst``: links that connect every two distinct fingerprints within ``distance`` bits.

    Blocks of up to ``large_block`` fingerprints are joined with themselves; larger
    ones are linked through midpoints, which is just as exact.
    """
    masks = block_masks(distance, spare)
    keyed = _keyed(prints, masks)
    shared = cut_lineage(keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), folder)
    members = cut_lineage(keyed.join(shared, ["mask", "key"]), folder)
    small = members.where(F.col("n") <= large_block)
    a, b = small.select("mask", "key", F.col("print").alias("src")), small.select("mask", "key", F.col("print").alias("dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance
    links = a.join(b, ["mask", "key"]).where((F.col("src") > F.col("dst")) & near).select("src", "dst").distinct()
    large = members.where(F.col("n") > large_block).drop("n")
    return links if large.isEmpty() else links.unionByName(_links_by_midpoint(large, masks, distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, spare: int = 3,
                    large_block: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (a long) and ``component_id``, the smallest id of its group.

    Documents with equal fingerprints are in one group, and so are those connected
    by links of at most ``distance`` bits. Texts without words have fingerprint 0
    and are linked like any other. A null id never names a group unless no member has an id.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("print")), folder)
    # Equal fingerprints are one vertex, so copies cost nothing from here on.
    vertices = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), folder)
    links = close_links(vertices.select("print"), distance, spare, large_block, folder)
    labels = connected_components(links).withColumnRenamed("id", "print").join(vertices, "print")
    # Stored, so that the fingerprints of a very large group can be split in the join.
    names = cut_lineage(labels.groupBy("component").agg(F.min("first_id").alias("component_id")), folder)
    linked = labels.select("print", "component").join(names, "component").select("print", "component_id")
    groups = cut_lineage(
        vertices.join(linked, "print", "left")
        .select("print", F.coalesce("component_id", "first_id").alias("component_id")), folder)
    return rows.join(groups, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id. Repeated rows of that id count as one.

    Rows of a group without any id are told apart by nothing, so one of them stays too.
    """
    spark = docs.sparkSession
    key, own = free_names(docs, "group", "version")
    numbered = docs.withColumn(own, F.xxhash64(*[F.col(c) for c in (id_col, text_col)]))
    groups = near_duplicates(
        docs.select(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                             F.xxhash64(id_col, text_col).alias("own")).alias("doc_id"), F.col(text_col).alias("text")),
        shingle_words, distance)
    keep = cut_lineage(groups.select(F.col("component_id.own").alias(own)).distinct(), run_dir(spark, "simhash"))
    return numbered.join(keep, own).dropDuplicates([own]).select(docs.columns)
