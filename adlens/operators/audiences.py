"""Audiences from user profiles: groups of similar users, and tags that the same users carry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage

# Tags are folded into this many dimensions, each with a random sign, which keeps distances
# between users nearly as they are and the centres small, however many tags there are.
DIMENSIONS = 4096
_SEED_USERS = 5000  # a fixed random sample that the first centres come from


def unit_vectors(profiles: DataFrame) -> DataFrame:
    """``user_key, at, value``: each user's tag weights, scaled to length 1, as a sparse vector of ``DIMENSIONS``."""
    h = F.xxhash64("tag")
    weight = F.col("weight").cast("double")
    folded = profiles.groupBy("user_key", F.pmod(h, F.lit(DIMENSIONS)).cast("int").alias("at")).agg(
        F.sum(F.when(F.shiftright(h, 40).bitwiseAND(F.lit(1)) == 1, weight).otherwise(-weight)).alias("w"),
        F.sum(weight * weight).alias("square"))
    # A user has at most DIMENSIONS entries.
    whole = folded.groupBy("user_key").agg(F.collect_list(F.struct("at", "w")).alias("e"), F.sqrt(F.sum("square")).alias("norm"))
    return whole.where("norm > 0").select(
        "user_key", F.col("e.at").alias("at"), F.transform("e.w", lambda w: (w / F.col("norm")).cast("float")).alias("value"))


def _flat(users: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and value of every entry."""
    size = users["at"].map(len).to_numpy()
    return np.repeat(np.arange(len(users)), size), np.concatenate(users["at"].to_numpy()), np.concatenate(users["value"].to_numpy())


def _distances(entries: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, centres: np.ndarray) -> np.ndarray:
    """Squared distance of ``n`` users of length 1 to each centre."""
    row, at, value = entries
    near = np.stack([np.bincount(row, value * c[at], n) for c in centres], axis=1)
    return np.maximum(0, 1 + (centres**2).sum(axis=1) - 2 * near)


def _sums(entries: tuple[np.ndarray, np.ndarray, np.ndarray], segment: np.ndarray, k: int) -> np.ndarray:
    row, at, value = entries
    return np.bincount(segment[row] * DIMENSIONS + at, value, k * DIMENSIONS).reshape(k, DIMENSIONS)


def _first_centres(users: pd.DataFrame, k: int, tries: int = 5) -> np.ndarray:
    """Centres of the sampled users: k-means++ from several starts, the tightest result."""
    entries, n, best = _flat(users), len(users), (np.inf, np.zeros((k, DIMENSIONS)))
    row, at, value = entries
    starts = np.searchsorted(row, np.arange(n + 1))

    def vector(i: int) -> np.ndarray:
        own = slice(starts[i], starts[i + 1])
        return np.bincount(at[own], value[own], DIMENSIONS)

    for seed in range(tries):
        rng = np.random.default_rng(seed)
        centres = vector(rng.integers(n))[None]
        while len(centres) < k:
            far = _distances(entries, n, centres).min(axis=1)
            centres = np.vstack([centres, vector(rng.choice(n, p=far / far.sum()) if far.sum() > 0 else rng.integers(n))])
        for _ in range(20):
            segment = _distances(entries, n, centres).argmin(axis=1)
            count = np.bincount(segment, minlength=k)[:, None]
            centres = np.where(count > 0, _sums(entries, segment, k) / np.maximum(count, 1), centres)
        spread = _distances(entries, n, centres).min(axis=1).sum()
        best = min(best, (spread, centres), key=lambda x: x[0])
    return best[1]


def _segments(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``user_key, segment, distance`` to the nearest centre."""
    sent = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in parts:
            if len(users):
                d = _distances(_flat(users), len(users), sent.value)
                yield pd.DataFrame({"user_key": users["user_key"], "segment": d.argmin(axis=1), "distance": d.min(axis=1)})

    return vectors.mapInPandas(run, "user_key string, segment int, distance double")


def _moved(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of the users nearest to each centre, and their numbers. Each task sends one sum for each segment."""
    k, sent = len(centres), vectors.sparkSession.sparkContext.broadcast(centres)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((k, DIMENSIONS)), np.zeros(k)
        for users in parts:
            if len(users):
                entries = _flat(users)
                segment = _distances(entries, len(users), sent.value).argmin(axis=1)
                total += _sums(entries, segment, k)
                count += np.bincount(segment, minlength=k)
        whole = np.hstack([total, count[:, None]])
        segment, at = np.nonzero(whole)
        yield pd.DataFrame({"segment": segment, "at": at, "value": whole[segment, at]})

    rows = vectors.mapInPandas(run, "segment int, at int, value double").groupBy("segment", "at").agg(F.sum("value").alias("value")).toPandas()
    whole = np.zeros((k, DIMENSIONS + 1))
    whole[rows["segment"], rows["at"]] = rows["value"]
    count = whole[:, -1:]
    return np.where(count > 0, whole[:, :-1] / np.maximum(count, 1), centres), count[:, 0]


def clusters(profiles: DataFrame, k: int, folder: str, most_rounds: int = 40) -> DataFrame:
    """``user_key, segment``: users with similar tag weights, by k-means on their vectors of length 1.

    The first centres come from a sample; every round then reads all users once. A segment without users
    starts anew at the user farthest from any centre, so only with fewer than ``k`` different users are there fewer segments.
    """
    vectors = cut_lineage(unit_vectors(profiles), folder)
    sample = vectors.orderBy(F.xxhash64("user_key"), "user_key").limit(_SEED_USERS).toPandas()
    if not len(sample):
        return vectors.select("user_key", F.lit(0).alias("segment"))
    centres = _first_centres(sample, k)
    for _ in range(most_rounds):
        moved, count = _moved(vectors, centres)
        change = np.abs(moved - centres).sum(axis=1).max()
        centres, empty = moved, np.flatnonzero(count == 0)
        if len(empty):
            far = _segments(vectors, centres).orderBy(F.desc("distance"), "user_key").limit(1).where("distance > 1e-6").select("user_key")
            user = vectors.join(far, "user_key").toPandas()
            if len(user):
                centres[empty[0]] = np.bincount(user["at"][0], user["value"][0], DIMENSIONS)
                continue
        if change < 1e-3:
            break
    return _segments(vectors, centres).select("user_key", "segment")


def tag_pairs(profiles: DataFrame, percent: float, folder: str) -> DataFrame:
    """Pairs of tags that at least ``percent`` percent of users carry both: ``tag_a, tag_b, users_a, users_b, users, lift``.

    ``profiles`` has one row for each user and tag. Tags that fewer users carry can't be in such a pair and go
    first. What remains of a user's tags is at most ``100 / percent`` times the mean number of tags, and their
    pairs are counted before they are shuffled.
    """
    carried = cut_lineage(profiles.select("user_key", "tag"), folder)
    n = carried.select("user_key").distinct().count()
    enough = F.col("users") * 100 >= F.lit(percent) * n
    common = cut_lineage(carried.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).where(enough), folder)
    lists = carried.join(common.select("tag"), "tag").groupBy("user_key").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    firsts = lists.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    rest = F.slice("tags", F.col("i") + 2, F.size("tags"))
    pairs = firsts.select("tag_a", F.explode(rest).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("users")).where(enough)
    single = lambda x: common.select(F.col("tag").alias(f"tag_{x}"), F.col("users").alias(f"users_{x}"))
    lift = F.col("users").cast("double") * n / (F.col("users_a").cast("double") * F.col("users_b"))
    return pairs.join(single("a"), "tag_a").join(single("b"), "tag_b").select(
        "tag_a", "tag_b", "users_a", "users_b", "users", lift.alias("lift"))
