"""Mixing sources to target word counts by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all
rates that give every source its target, those closest to 1 in relative entropy have
the form ``exp(multiplier * size)``, cut off at ``max_copies``. The multipliers solve
a convex dual problem with one unknown per source, by Newton steps.

Rates depend only on source and size. Documents are therefore counted once per
source and size, and each Newton step aggregates that small table. Rates become whole
copies from the largest size to the smallest, each size making up for the rounding of
the sizes before it, so a source misses its target by about one small document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.columns import free_names
from adlens.llm.ordering import with_position
from adlens.workspace import cut_lineage, run_dir

_NO_SOURCE = "~"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null and sorts by code point with the missing source last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(_NO_SOURCE))


def weighted_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``key, source_size``: ``share`` of all words, split by weight.

    Weights repeat over the sources in key order. A target stops at ``most`` times its
    source's size, and the excess goes to the other sources by weight. In order of
    size over weight the capped sources come first, so one running sum finds the
    level at which nothing is left over.
    """
    in_order = Window.orderBy("key")
    weight = F.get(F.lit([float(w) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights)).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    rows = rows.withColumn("fills_at", F.col("cap") / F.col("weight"))
    upward = Window.orderBy("fills_at", "key")
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    after = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "key", "level"))).over(Window.partitionBy())
    target = F.least("cap", F.coalesce(level["level"] * F.col("weight"), F.col("cap")))
    return rows.select("key", "source_size", target.alias("target"))


def _rate(multiplier: Column, size: Column, max_copies: int) -> Column:
    return F.exp(F.least(multiplier * size, F.lit(math.log(max_copies))))


def solve_multipliers(cells: DataFrame, targets: DataFrame, max_copies: int, folder: str,
                      tolerance: float = 1e-9) -> DataFrame:
    """``key, source_size, target, multiplier``: Newton steps on the dual, kept inside a shrinking bracket.

    ``cells`` has ``key, size, n``. A source whose target is 0 or all of its copies needs no step.
    """
    state = targets.select(
        "*",
        # At these ends the rates give at most, and at least, the target, as sizes are 1 or more.
        F.least(F.lit(0.0), F.log(F.try_divide("target", "source_size"))).alias("low"),
        F.lit(math.log(max_copies)).alias("high"),
        F.lit(0.0).alias("multiplier"),
        ((F.col("target") <= 0) | (F.col("target") >= max_copies * F.col("source_size"))).alias("done"),
    )
    state = cut_lineage(state, folder)
    while not state.where("NOT done").isEmpty():
        rate = _rate(F.col("multiplier"), F.col("size"), max_copies)
        words = F.col("n") * F.col("size") * rate
        free = F.col("multiplier") * F.col("size") < math.log(max_copies)
        sums = cells.where("size > 0").join(state.where("NOT done"), "key").groupBy("key").agg(
            F.sum(words).alias("words"), F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        error = F.col("words") - F.col("target")
        m = F.col("multiplier")
        step = (
            state.join(sums, "key", "left")
            .withColumn("low", F.when(error < 0, m).otherwise(F.col("low")))
            .withColumn("high", F.when(error >= 0, m).otherwise(F.col("high")))
        )
        newton = m - F.try_divide(error, F.col("slope"))
        middle = (F.col("low") + F.col("high")) / 2
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        good = (F.abs(error) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-15)
        state = cut_lineage(step.select(
            "key", "source_size", "target", "low", "high",
            F.when(F.col("done") | good, m).when(inside, newton).otherwise(middle).alias("multiplier"),
            (F.col("done") | F.coalesce(good, F.lit(True))).alias("done"),
        ), folder)
    return state


def _round_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies for the sizes of one source: all documents get ``base``, and ``extra`` of them one more."""
    cells = cells.sort_values("size", ascending=False)
    base = np.floor(cells["rate"].to_numpy() + 1e-12)
    wanted = np.maximum(0, cells["rate"].to_numpy() - base)
    extra, carry = [], 0.0
    for size, n, part in zip(cells["size"].tolist(), cells["n"].tolist(), wanted.tolist(), strict=True):
        need = size * n * part + carry
        # Documents at a whole rate stay as they are: at the largest rate none may get more.
        take = min(n, max(0, round(need / size))) if size and part > 0 else 0
        carry = need - take * size
        extra.append(take)
    return cells.assign(base=base.astype("int64"), extra=np.array(extra, "int64"))[["key", "size", "base", "extra"]]


def plan_copies(rows: DataFrame, targets, max_copies: int, folder: str) -> DataFrame:
    """``key, size, base, last, source_size, target`` for ``rows`` of ``key, size, draw``.

    A document gets ``base`` copies, and one more if its ``draw`` is at most ``last``.
    ``targets`` is a function from ``key, source_size`` to the same with ``target``.
    One source has at most as many rows here as it has different sizes, fewer than
    the square root of twice its words.
    """
    placed = with_position(rows, [F.col("key"), F.col("size"), F.col("draw")], folder)
    cells = cut_lineage(
        placed.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first")), folder)
    sizes = cells.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    state = solve_multipliers(cells, targets(sizes), max_copies, folder)
    rate = (
        F.when(F.col("target") <= 0, F.lit(0.0))
        .when(F.col("target") >= max_copies * F.col("source_size"), F.lit(float(max_copies)))
        .otherwise(_rate(F.col("multiplier"), F.col("size"), max_copies))
    )
    whole = cells.join(state, "key").select("key", "size", "n", rate.alias("rate")).groupBy("key").applyInPandas(
        _round_rates, "key string, size long, base long, extra long")
    plan = cut_lineage(cells.join(whole, ["key", "size"]).join(state.select("key", "source_size", "target"), "key"), folder)
    # The draw of the last document that gets one more copy; positions are unique, so hot sizes are no burden.
    last = plan.where("extra > 0").select("key", "size", (F.col("first") + F.col("extra") - 1).alias("position")).join(
        placed.select("position", F.col("draw").alias("last")), "position").drop("position")
    return cut_lineage(plan.join(last, ["key", "size"], "left").drop("n", "first", "extra"), folder)


def mix(docs: DataFrame, targets, max_copies: int = 2, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies``. Reruns give the same copies.

    A null text has size 0; documents without a source form one source. Which
    documents of a size get the additional copy depends on a hash of their ids.
    """
    folder = run_dir(docs.sparkSession, "entropy_mixing")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), source_key(F.col(source_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(id_col).alias("draw")), folder)
    plan = plan_copies(rows.drop("doc_id"), targets, max_copies, folder)
    return rows.join(plan, ["key", "size"]).select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def _copies() -> Column:
    return F.col("base") + F.coalesce((F.col("draw") <= F.col("last")).cast("long"), F.lit(0))


def repeat_documents(docs: DataFrame, targets, max_copies: int = 2, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it. Columns stay as they are."""
    folder = run_dir(docs.sparkSession, "entropy_mixing")
    columns = {"key": source_key(F.col(source_col)), "size": word_count(F.col(text_col)), "draw": F.xxhash64(id_col)}
    counted = cut_lineage(docs.select(*[c.alias(k) for k, c in columns.items()]), folder)
    plan = plan_copies(counted, targets, max_copies, folder)
    key, size, copies = free_names(docs, "mix_key", "mix_size", "mix_copies")
    cells = plan.select(F.col("key").alias(key), F.col("size").alias(size), F.struct("base", "last").alias(copies))
    taken = F.col(copies)["base"] + F.coalesce((columns["draw"] <= F.col(copies)["last"]).cast("long"), F.lit(0))
    rows = docs.withColumns({key: columns["key"], size: columns["size"]}).join(cells, [key, size])
    return rows.withColumn(copies, F.explode(F.array_repeat(F.lit(1), taken.cast("int")))).select(docs.columns)
