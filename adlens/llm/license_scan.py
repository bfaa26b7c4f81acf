"""License detection by ordered signature rules.

A text is reduced to its words. Only words that are a rule's keyword are looked at
closer, with some words around them, and only the rules of that keyword are tried
there. A finding inside the span of another that is at least as strong is dropped, so
"GNU General Public License, version 3" is not also a plain GPL. Everything here is
DataFrame expressions.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.license_rules import Rule, rules
from adlens.workspace import cut_lineage, run_dir

_AFTER = 24  # words from the keyword on that a pattern may cover
_CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def normal_words(text: Column) -> Column:
    """The text's words, in lower case for A to Z, with one space between them.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    # Lower case would turn the Kelvin sign and the dotted capital I into ASCII letters.
    kept = F.translate(F.coalesce(text, F.lit("")), "\u212a\u0130", "\u00df\u00df")
    return F.trim(F.regexp_replace(F.lower(kept), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _any_word(words: list[str]) -> str:
    """A pattern for a place where one of ``words`` stands, which tries only those with the right first letter."""
    starts = groupby(sorted(words), key=lambda w: w[0])
    return "(?:^| )(?:" + "|".join(f"{c}(?:{'|'.join(w[1:] for w in group)})" for c, group in starts) + ")(?= |$)"


def _places(words: Column, keywords: list[str], lead: int) -> Column:
    """``at, keyword, before, around`` for each keyword in an array of words."""
    found = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("keyword"))),
                     lambda x: x["keyword"].isin(keywords))
    return F.transform(found, lambda x: F.struct(
        x["at"].alias("at"), x["keyword"].alias("keyword"), F.least(x["at"], F.lit(lead)).alias("before"),
        F.array_join(F.slice(words, F.greatest(x["at"] - lead, F.lit(0)) + 1, lead + _AFTER), " ").alias("around"),
    ))


def _findings(scanned: DataFrame, signatures: list[Rule]) -> DataFrame:
    """``row, start, end, label, rank, base``: every place where a rule matches; ``end`` is exclusive."""
    spark = scanned.sparkSession
    table = spark.createDataFrame(
        [r._replace(pattern=f"^(?:{r.pattern})(?= |$)") for r in signatures],
        "label string, keyword string, lead int, pattern string, rank int, base boolean")
    near = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*")
    # The rules are a fixed list of a few hundred.
    tried = near.join(F.broadcast(table), "keyword").where(F.col("before") >= F.col("lead"))
    ahead = F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("lead") + 1, _AFTER), " ")
    match = F.call_function("regexp_extract", ahead, F.col("pattern"), F.lit(0))
    hits = tried.select("row", (F.col("at") - F.col("lead")).cast("long").alias("start"), "label", "rank", "base",
                        match.alias("match")).where(F.col("match") != "")
    return hits.withColumn("end", F.col("start") + F.size(F.split("match", " ")).cast("long")).drop("match")


def _resolved(findings: DataFrame) -> DataFrame:
    """Adds ``stands``: false inside another finding that is as strong or stronger."""
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "label").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for rank in _CONFIDENCE:
        reach = F.max(F.when(F.col("rank") == rank, F.col("end"))).over(earlier)
        covered = covered | ((F.col("rank") >= rank) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    return findings.withColumn("stands", ~covered)


def scan_licenses(docs: DataFrame, signatures: list[Rule] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its number of words and all findings that stand or are base phrases.

    Returns ``doc_id, n_words, findings`` with ``start, end, label, rank, base, stands``,
    positions in words. A null text is empty. Repeated ids keep a row each.
    """
    signatures = signatures or rules()
    keywords = sorted({r.keyword for r in signatures})
    words = normal_words(F.col(text_col))
    gate = F.col("words").rlike(_any_word(keywords))
    count = F.when(F.col("words") == "", 0).otherwise(F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "))) + 1)
    # The array is a column of its own, as an expression inside the places would run again for each of them.
    gated = docs.select(F.col(id_col).alias("doc_id"), words.alias("words")).select(
        "doc_id", count.cast("long").alias("n_words"), F.when(gate, F.split("words", " ")).alias("words"))
    places = _places(F.col("words"), keywords, max(r.lead for r in signatures))
    folder = run_dir(docs.sparkSession, "license_scan")
    scanned = cut_lineage(
        gated.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", places.alias("places")), folder)
    standing = _resolved(_findings(scanned, signatures)).where("stands OR base")
    each = F.struct("start", "end", "label", "rank", "base", "stands")
    found = standing.groupBy("row").agg(F.array_sort(F.collect_list(each)).alias("findings"))
    return scanned.drop("places").join(found, "row", "left").drop("row")


def summary(scan: DataFrame) -> DataFrame:
    """``scan`` without the findings, but with base phrases counted and all labels joined."""
    base = F.filter(F.coalesce("findings", F.array().cast("array<struct<start:long,end:long,label:string,rank:int,base:boolean,stands:boolean>>")),
                    lambda f: f["base"])
    joined = lambda found: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ","), F.lit(""))
    strongest = F.array_min(F.transform("findings", lambda f: f["rank"]))
    confidence = F.coalesce(F.get(F.lit([_CONFIDENCE[rank] for rank in sorted(_CONFIDENCE)]), strongest - 1), F.lit(0.0))
    return scan.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda f: f["start"])).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("findings")).alias("labels"), confidence.alias("score"))
