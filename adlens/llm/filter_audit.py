"""What each filter of a cleaning chain removes, for every order the filters can run in.

A document's fate depends only on which filters it fails. Documents are therefore counted
once for each set of failed filters, and every such cell is followed through all orders
with array expressions. The numbers of cells, orders and steps do not grow with the data.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage

_WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, _WORD_GAP), lambda w: w != "")


def capitals(text: Column) -> Column:
    """How many of A to Z the text has."""
    return F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))


def with_copies_marked(docs: DataFrame, text_col: str, id_col: str, name: str, folder: str) -> DataFrame:
    """Adds ``name``: whether a document with a smaller id has the same text. The text itself is dropped.

    Texts are compared by SHA-256. A null text equals only other null texts. A null id
    counts as larger than all others.
    """
    # Stored, so that texts are read once and the rows of a text with very many copies can be split in the join.
    rows = cut_lineage(docs.withColumn("_digest", F.unhex(F.sha2(text_col, 256))).drop(text_col), folder)
    firsts = rows.groupBy("_digest").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    known = rows.join(cut_lineage(firsts.drop("_n"), folder), "_digest", "left")
    later = F.col("_first").isNotNull() & (F.col(id_col).isNull() | (F.col(id_col) > F.col("_first")))
    return known.withColumn(name, later).drop("_digest", "_first")


def _steps(order: Column, fails: Column, weights: dict[str, Column]) -> Column:
    """What happens at each step of one order to the documents that fail the filters in ``fails``."""
    fail_count = F.aggregate(fails, F.lit(0), lambda n, f: n + f.cast("int"))

    def step(which: Column, i: Column) -> Column:
        gone = F.aggregate(F.slice(order, F.lit(1), i), F.lit(False), lambda a, f: a | F.get(fails, f))
        fail = F.get(fails, which)
        count = lambda condition, weight="n": F.when(condition, weights[weight]).otherwise(F.lit(0)).cast("long")
        return F.struct(
            which.alias("which"), count(~gone & ~fail).alias("kept"), count(~gone & fail).alias("removed"),
            count(gone & fail).alias("redundant"), count(fail & (fail_count == 1)).alias("unique_fails"),
            *[count(~gone & fail, w).alias(f"{w}_lost") for w in weights if w != "n"],
        )

    return F.transform(order, step)


def audit(docs: DataFrame, filters: list[str], losses: list[str], part: str) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter does.

    ``filters`` and ``losses`` name boolean columns of ``docs``: that a document fails a filter, and
    that its loss is to be counted; null is false. Null parts count with the empty string.

    Returns ``part, filter_order, step, filter``; documents ``kept`` after the step, ``removed`` at it,
    ``redundant`` (failing the filter, but removed before), and ``unique_fails`` (failing no other filter);
    ``<loss>_lost`` among the removed; and ``shapley``, what the filter removes in the part over all orders.
    An empty table has no parts and gives no rows.
    """
    flags = [F.coalesce(F.col(c), F.lit(False)) for c in filters]
    cells = docs.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.array(*flags).alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"_{i}") for i, c in enumerate(losses)])
    weights = {"n": F.col("n")} | {c: F.col(f"_{i}") for i, c in enumerate(losses)}
    orders = F.lit([list(p) for p in permutations(range(len(filters)))])
    followed = cells.select("part", F.posexplode(F.transform(orders, lambda o: _steps(o, F.col("fails"), weights))).alias("nth", "steps"))
    each = followed.select("part", "nth", F.posexplode("steps").alias("at", "s"))
    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in losses]]
    summed = each.groupBy("part", "nth", "at", "s.which").agg(*[F.sum(f"s.{c}").alias(c) for c in counts])
    names = F.lit(filters)
    return summed.select(
        "part", F.array_join(F.transform(F.get(orders, F.col("nth")), lambda f: F.get(names, f)), "").alias("filter_order"),
        (F.col("at") + 1).alias("step"), F.get(names, F.col("which")).alias("filter"), *counts,
        F.sum("removed").over(Window.partitionBy("part", "which")).alias("shapley"),
    )
