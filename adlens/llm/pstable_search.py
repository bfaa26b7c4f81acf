"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors get one more coordinate that lifts them all to the largest norm; the nearest
vectors are then those with the largest inner product. Each table projects vectors on
a few random Gaussian directions and cuts the projections into cells; equal cells make
a bucket. A query visits the buckets in order of the estimated chance that a neighbour
fell there (Lv et al., "Multi-Probe LSH", 2007) until the chances add up to ``reach`` and
the visited buckets hold enough vectors. How far away a query's neighbours are is estimated
for each query from a sample, so isolated vectors look further than those in a cluster.
Candidates of all tables are scored exactly on the original vectors and merged.

Equal vectors are hashed once. Buckets are gathered into blocks of bounded size, and a
bucket larger than a block is spread over several, so no task gets a hot bucket whole.
A block that many queries visit is compared with a part of them at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage, run_dir

_CELLS = 16  # per direction; the outer two are open-ended
_SAMPLE = 2000


@dataclass(frozen=True)
class Hashing:
    """``tables`` sets of ``directions`` projections, cut into cells ``width`` norms wide.

    ``reach``: the estimated chance of a neighbour being in the visited buckets.
    ``block``: vectors, and queries, that one task compares at a time.
    """

    tables: int = 2
    directions: int = 4
    width: float = 0.75
    reach: float = 0.95
    block: int = 4096
    seed: int = 11


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class _Index:
    """Random directions, the occupied buckets of each table and the blocks that hold them."""

    def __init__(self, dims: int, norm: float, enough: int, hashing: Hashing):
        rng = np.random.default_rng(hashing.seed)
        self.hashing, self.norm, self.enough = hashing, norm, enough
        self.directions = rng.normal(size=(hashing.tables, dims + 1, hashing.directions))
        self.shift = rng.uniform(0, 1, (hashing.tables, hashing.directions))
        self.buckets: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.first_block: list[np.ndarray] = []
        self.parts: list[np.ndarray] = []

    def _projected(self, lifted: np.ndarray, table: int) -> np.ndarray:
        """Projections in cell widths."""
        return lifted @ self.directions[table] / (self.hashing.width * self.norm) + self.shift[table]

    def codes(self, x: np.ndarray, table: int) -> np.ndarray:
        lift = np.sqrt(np.maximum(0, self.norm**2 - (x * x).sum(axis=1)))
        cell = np.clip(np.floor(self._projected(np.column_stack([x, lift]), table)) + _CELLS // 2, 0, _CELLS - 1)
        return cell.astype(np.int64) @ _CELLS ** np.arange(self.hashing.directions)

    def add_table(self, buckets: np.ndarray, sizes: np.ndarray) -> None:
        """Put buckets, in order, into blocks of about ``block`` vectors; larger buckets get blocks of their own."""
        parts = -(-sizes // self.hashing.block)
        alone = np.where(parts > 1, parts * self.hashing.block, sizes)
        end = np.cumsum(alone)
        first = (end - alone) // self.hashing.block
        self.buckets.append(buckets)
        self.sizes.append(sizes)
        self.first_block.append(first)
        self.parts.append(np.where(parts > 1, parts + 1, 1))

    def block_of(self, codes: np.ndarray, salt: np.ndarray, table: int) -> np.ndarray:
        at = np.searchsorted(self.buckets[table], codes)
        return self.first_block[table][at] + salt % self.parts[table][at]

    def _inside(self, queries: np.ndarray, distance: np.ndarray, table: int) -> np.ndarray:
        """The estimated chance that a neighbour ``distance`` away lies in each cell, for each query and direction."""
        scaled = queries * (self.norm / np.linalg.norm(queries, axis=1))[:, None]
        # Summed in the order of the coordinates, so a query visits the same buckets in whatever batch it comes.
        at = np.zeros((len(queries), self.hashing.directions))
        for i in range(queries.shape[1]):
            at += scaled[:, i, None] * self.directions[table][i]
        at = at / (self.hashing.width * self.norm) + self.shift[table]
        edges = np.arange(_CELLS + 1.0) - _CELLS // 2
        edges[[0, -1]] = -1e3, 1e3
        z = (edges - at[:, :, None]) * (self.hashing.width * self.norm / distance)[:, None, None]
        below = (1 + np.tanh(np.sqrt(2 / np.pi) * (z + 0.044715 * z**3))) / 2  # the normal distribution, closely
        # Cells too far off for a chance still come in order of their distance.
        gap = np.maximum(0, np.maximum(z[:, :, :-1], -z[:, :, 1:]))
        return np.diff(below, axis=2) + 1e-12 / (1 + gap**2)

    def _chance(self, inside: np.ndarray, places: np.ndarray, table: int) -> np.ndarray:
        """For each query, the chance of the buckets at ``places``: a row of them for all queries, or a column with one for each."""
        cells = self.buckets[table][places][..., None] // _CELLS ** np.arange(self.hashing.directions) % _CELLS
        query, chance = np.arange(len(inside))[:, None], np.ones((len(inside), places.shape[1]))
        for i in range(self.hashing.directions):
            chance *= inside[query, i, cells[..., i]]
        return chance

    def visited(self, queries: np.ndarray, distance: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query, which of the table's buckets it visits, given how far away its neighbours are, and the place of the last."""
        chance = self._chance(self._inside(queries, distance, table), np.arange(len(self.buckets[table]))[None], table)
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, axis=1)
        before = np.cumsum(ranked, axis=1) - ranked
        sizes = self.sizes[table][order]
        held = np.cumsum(sizes, axis=1) - sizes
        more = (before < self.hashing.reach * chance.sum(axis=1, keepdims=True)) | (held < self.enough)
        out = np.empty(chance.shape, bool)
        np.put_along_axis(out, order, more, axis=1)
        return out, order[np.arange(len(order)), more.sum(axis=1) - 1]

    def visited_among(self, places: np.ndarray, queries: np.ndarray, distance: np.ndarray, last: np.ndarray, table: int) -> np.ndarray:
        """What ``visited`` says of the buckets at ``places``, from the ``last`` bucket of each query, without ranking all others."""
        inside = self._inside(queries, distance, table)
        chance, least = self._chance(inside, places[None], table), self._chance(inside, last[:, None], table)
        return (chance > least) | ((chance == least) & (places <= last[:, None]))


def _distances(queries: np.ndarray, sample: np.ndarray, nth: int, norm: float) -> np.ndarray:
    """How far each query is from its ``nth`` neighbour in the sample, once all are lifted to the largest norm."""
    dots = (queries * (norm / np.linalg.norm(queries, axis=1))[:, None]) @ sample.T
    return np.sqrt(np.maximum(1e-6 * norm**2, 2 * norm**2 - 2 * np.partition(dots, -nth, axis=1)[:, -nth]))


def _best(q: np.ndarray, x: np.ndarray, seen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of the ``k`` best rows seen by each query, best first; among equal scores the first row wins.

    Fast sums round differently from place to place. All rows that come within the rounding error
    of the ``k``-th are scored again, summed in the order of the coordinates, so equal data give
    equal scores everywhere.
    """
    fast = np.where(seen, q @ x.T, -np.inf)
    cut = np.partition(fast, -min(k, len(x)), axis=1)[:, -min(k, len(x)), None]
    error = 4 * np.finfo(float).eps * q.shape[1] * np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1).max()
    query, row = np.nonzero(seen & (fast >= cut - error))
    score = np.zeros(len(query))
    for i in range(q.shape[1]):
        score += q[query, i] * x[row, i]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], row[top], score[top]


def _compare(index: _Index, k: int):
    """The best ``k`` vectors of a block for each query that visits it, in one row."""
    groups = math.ceil(math.sqrt(sum(int((f + n).max()) for f, n in zip(index.first_block, index.parts, strict=True))))

    def run(key: tuple, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(queries):
            data = data.sort_values(["first", "id"])  # among equal scores the smaller row number wins
            x, first, ids = np.stack(data["vector"]), data["first"].to_numpy(), data["id"].to_numpy()
            places, local = np.unique(np.searchsorted(index.buckets[key[0]], data["bucket"].to_numpy()), return_inverse=True)
            for at in range(0, len(queries), 512):
                part = queries.iloc[at : at + 512]
                q = np.stack(part["vector"])
                seen = index.visited_among(places, q, part["distance"].to_numpy(), part["last"].to_numpy(), key[0])
                query, row, score = _best(q, x, seen[:, local], k)
                ends = np.searchsorted(query, np.arange(len(q) + 1))
                for name, a, b in zip(part["id"], ends, ends[1:], strict=False):
                    out.append((name, int(key[1]) % groups, -score[a:b], first[row[a:b]], ids[row[a:b]]))
        return pd.DataFrame(out, columns=["query", "part", "minus", "first", "id"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int, hashing: Hashing = Hashing(), id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` rows with the largest inner product found.

    A row is never its own neighbour. Ties go to the smaller id. Vectors that are
    null or zero, hold a null or non-finite number, or differ in length from most
    vectors take no part. Repeated ids are searched and found once per row.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "pstable_search")
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(_usable(vector)).select(
        F.col(id_col).alias("vec_id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["n"])
    # Equal vectors share one id, two hashes of the vector, and only the k + 1 smallest of their rows can be neighbours.
    same = rows.select("vec_id", "asks", F.concat_ws(".", F.hex(F.xxhash64("vector")), F.hex(F.hash("vector"))).alias("id"), "vector")
    first = same.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    classes = cut_lineage(first.groupBy("id").agg(
        F.array_sort(F.collect_list("vec_id")).alias("members"), F.first("vector").alias("vector")), folder)
    asked = cut_lineage(same.where("asks").select("vec_id", "id"), folder)

    square, count = classes.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.count(F.lit(1))).first()
    norm = square**0.5
    sample = np.array([r["vector"] for r in classes.orderBy("id").limit(_SAMPLE).select("vector").collect()])
    # The k-th neighbour of all has this rank in the sample, and one more as the query may be there itself.
    nth = min(len(sample), math.ceil(k * len(sample) / count) + 1)
    index = _Index(lengths["n"], norm, k + 1, hashing)

    @F.pandas_udf("double")
    def distance(x: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([_distances(np.stack(x.iloc[at : at + 512]), sample, nth, norm) for at in range(0, len(x), 512)]))

    def codes(table: int) -> Column:
        @F.pandas_udf("long")
        def run(x: pd.Series) -> pd.Series:
            return pd.Series(index.codes(np.stack(x), table))
        return run("vector")

    data = []
    for table in range(hashing.tables):
        coded = cut_lineage(classes.select("id", F.get("members", 0).alias("first"), "vector", codes(table).alias("bucket")), folder)
        # At most 16 ** directions rows, however many vectors there are.
        sizes = coded.groupBy("bucket").count().toPandas().sort_values("bucket")
        index.add_table(sizes["bucket"].to_numpy(), sizes["count"].to_numpy())
        data.append(coded.withColumn("table", F.lit(table)))
    queries = asked.select("id").distinct().join(classes.select("id", "vector"), "id").withColumn("distance", distance("vector"))
    return _search(data, asked, cut_lineage(queries, folder), classes, index, k)


def _smallest(lists: str, n: int, copies: int) -> Column:
    """The ``n`` smallest different items of a group's ``lists``, in order; none may come more than ``copies`` times.

    Spark finds copies by comparing every item with every other, so only the first of the sorted items are compared.
    """
    items = F.sort_array(F.flatten(F.collect_list(lists)))
    return F.slice(F.array_distinct(F.slice(items, 1, copies * n)), 1, n)


def _search(data: list[DataFrame], asked: DataFrame, queries: DataFrame, classes: DataFrame, index: _Index, k: int) -> DataFrame:
    @F.pandas_udf("long")
    def block(bucket: pd.Series, salt: pd.Series, table: pd.Series) -> pd.Series:
        return pd.Series(index.block_of(bucket.to_numpy(), salt.to_numpy(), int(table.iloc[0])))

    @F.pandas_udf("array<struct<table:int,block:long,last:long>>")
    def blocks(vector: pd.Series, distance: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in vector]
        for at in range(0, len(vector), 512):
            q, far = np.stack(vector.iloc[at : at + 512]), distance.iloc[at : at + 512].to_numpy()
            for t in range(index.hashing.tables):
                (seen, last), start, parts = index.visited(q, far, t), index.first_block[t], index.parts[t]
                for i, row in enumerate(seen):
                    own = np.unique(start[row])
                    more = [np.arange(a, a + n) for a, n in zip(start[row & (parts > 1)], parts[row & (parts > 1)], strict=True)]
                    out[at + i] += [{"table": t, "block": int(b), "last": int(last[i])} for b in np.unique(np.concatenate([own, *more]))]
        return pd.Series(out)

    stored = data[0]
    for more in data[1:]:
        stored = stored.unionByName(more)
    stored = stored.withColumn("block", block("bucket", F.pmod(F.xxhash64("id"), F.lit(1 << 30)), "table"))
    folder, place = run_dir(asked.sparkSession, "pstable_search"), ["table", "block"]
    routed = cut_lineage(queries.withColumn("to", blocks("vector", "distance")), folder)
    visits = routed.select("id", "vector", "distance", F.explode("to").alias("to")).select("id", "vector", "distance", "to.*")
    shares = cut_lineage(visits.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / index.hashing.block).alias("shares")), folder)
    sent = visits.join(shares, place).withColumn("share", F.pmod(F.xxhash64("id"), "shares")).drop("shares")
    spread = stored.join(shares, place).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    found = spread.groupBy(*place, "share").cogroup(sent.groupBy(*place, "share")).applyInPandas(
        _compare(index, k + 1), "query string, part int, minus array<double>, first array<long>, id array<string>")
    # Tables may find the same vector. Merging in two steps keeps the lists short however many blocks there are.
    best = _smallest("near", k + 1, index.hashing.tables).alias("near")
    merged = found.select("query", "part", F.arrays_zip("minus", "first", "id").alias("near")).groupBy("query", "part").agg(best)
    top = merged.groupBy("query").agg(best).select("query", F.explode("near").alias("n")).select(
        "query", (-F.col("n.minus")).alias("score"), F.col("n.id").alias("id")).join(classes.select("id", "members"), "id")
    each = top.select("query", "score", F.explode("members").alias("vec_id"))
    lists = each.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("near"))
    lists = cut_lineage(lists.select(F.col("query").alias("id"), F.slice("near", 1, k + 1).alias("near")), folder)
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    ranked = asked.withColumnRenamed("vec_id", "query_id").join(lists, "id").select("query_id", F.posexplode(others).alias("at", "n"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"),
                         (-F.col("n.minus")).alias("score"))
