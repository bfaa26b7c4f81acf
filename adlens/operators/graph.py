"""Connected components of large undirected graphs as DataFrame rounds.

The algorithm alternates the large-star and small-star operations of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is two hash aggregations (a minimum per vertex) and two equi-joins, so no vertex
ever has its neighbour list collected. The minima are written to the shared
checkpoint folder before they are joined: adaptive execution splits a hub's rows
only where no aggregation stands between the shuffle and the join. The edges of
each round are written there too, so a lost executor's work is re-read instead
of recomputed from the start, and a round's tables are deleted once the next one
is written. The loop ends when the edges form stars, which the first aggregation
of a round notices by itself: its minima are then the smallest vertices of the
components. Every round lowers some parent, so the loop always ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage, remove_own_dir, run_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(node, parent)`` with ``parent < node``; self-loops dropped, repeats kept."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("parent").alias("x"), F.col("node").alias("y")).unionByName(
        e.select(F.col("node").alias("x"), F.col("parent").alias("y"))
    )


def _neighbourhood_minima(e: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """``x, m``: the smallest vertex of each vertex and its neighbours, and whether the edges form stars.

    They do if no vertex has both smaller and larger neighbours, nor two different smaller ones.
    """
    smaller = F.when(F.col("y") < F.col("x"), F.col("y"))
    near = _both_ways(e).groupBy("x").agg(F.min("y").alias("m"), F.max("y").alias("most"), F.max(smaller).alias("below"))
    bent = F.col("below").isNotNull() & ((F.col("most") > F.col("x")) | (F.col("below") != F.col("m")))
    seen = Observation()
    mins = near.observe(seen, F.count_if(bent).alias("bent")).select("x", F.least("x", "m").alias("m"))
    return cut_lineage(mins, folder), seen.get["bent"] == 0


def _large_star(e: DataFrame, mins: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the smallest vertex of its neighbourhood.

    Duplicates are left in: the small-star step that follows takes minima, which
    ignore them, and removes them in its own final ``distinct``, saving a shuffle.
    """
    return (
        _both_ways(e).where(F.col("y") > F.col("x"))
        .join(mins, "x")
        .select(F.col("y").alias("node"), F.col("m").alias("parent"))
    )


def _small_star(e: DataFrame, folder: str) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the smallest of them."""
    mins = cut_lineage(e.groupBy("node").agg(F.min("parent").alias("m")), folder)
    moved = (
        e.join(mins, "node")
        .where(F.col("parent") != F.col("m"))
        .select(F.col("parent").alias("node"), F.col("m").alias("parent"))
    )
    return moved.unionByName(mins.select("node", F.col("m").alias("parent"))).distinct()


def _smallest_connected(edges: DataFrame, folder: str) -> DataFrame:
    """``x, m``: the smallest vertex of the component of each vertex that has an edge to another one.

    Each round's tables are written under ``folder``; only the last round's remain.
    """
    spark, e, n, held = edges.sparkSession, _normalise(edges), 0, None
    mins, done = _neighbourhood_minima(e, f"{folder}/round-0")
    while not done:
        n += 1
        new = f"{folder}/round-{n}"
        e = cut_lineage(_small_star(cut_lineage(_large_star(e, mins), new), new), f"{new}-edges")
        remove_own_dir(spark, new)
        remove_own_dir(spark, f"{folder}/round-{n - 1}")
        if held:
            remove_own_dir(spark, held)
        held = f"{new}-edges"
        mins, done = _neighbourhood_minima(e, new)
    return mins


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``id, component`` for every vertex: the smallest id of its connected set.

    ``edges`` has ``src, dst`` (direction ignored, repeats and self-loops
    harmless); ``vertices`` has ``id`` and adds vertices with no edges. Every
    edge end is a vertex too. An isolated vertex labels itself.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    rounds = f"{folder}/rounds"
    # The input is read once: both the rounds and the vertex list start from this copy.
    edges = cut_lineage(edges.select("src", "dst"), rounds)
    linked = _smallest_connected(edges, rounds).select(F.col("x").alias("id"), F.col("m").alias("component"))
    # Vertices without another one stand for themselves. No component is larger than its id, so the minimum is right.
    alone = edges.where(F.col("src").eqNullSafe(F.col("dst")) | F.col("src").isNull() | F.col("dst").isNull())
    ids = alone.select(F.coalesce("src", "dst").alias("id"))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    labels = linked.unionByName(ids.where(F.col("id").isNotNull()).select("id", F.col("id").alias("component")))
    # Callers join the labels more than once; a stored copy keeps them from re-running the rounds.
    stored = cut_lineage(labels.groupBy("id").agg(F.min("component").alias("component")), folder)
    remove_own_dir(spark, rounds)
    return stored
