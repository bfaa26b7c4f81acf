"""Identity resolution: device ids seen on the same log row belong to one person.

Each row with ids links its first id to every id it carries (a star, so the
graph has at most 15 edges per row rather than all pairs). Connected components
over those edges give the person; its label is the smallest id in binary
string order. Tag sums for a person are reduced per first id before the join
to the labels, so the join moves one row per (id, tag) instead of one per log
row, and a hot id costs one row per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, primary_user_key
from adlens.functions.tags import empty_tags
from adlens.operators.graph import connected_components
from adlens.operators.joins import stored_lookup
from adlens.operators.tags import explode_tags, standard_tags, with_catalogue_name
from adlens.workspace import cut_lineage, run_dir


def rows_with_ids(log: DataFrame, keep: list[str], ignore_ids: list[str] | None = None) -> DataFrame:
    """Rows carrying at least one id, with ``ids`` (priority order) and ``first_id``."""
    rows = log.select(*keep, all_user_ids(ignore_ids).alias("ids")).where(F.size("ids") > 0)
    return rows.withColumn("first_id", F.get("ids", 0))


def identity_edges(log: DataFrame, ignore_ids: list[str] | None = None) -> DataFrame:
    """Distinct ``src, dst``: each row's first id to each of its ids, itself included."""
    rows = rows_with_ids(log, [], ignore_ids)
    return rows.select(F.col("first_id").alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_labels(log: DataFrame, ignore_ids: list[str] | None = None) -> DataFrame:
    """``id, component`` for every id of the log."""
    return connected_components(identity_edges(log, ignore_ids))


def fold_in(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, previous``: stored ``labels`` after new ``edges`` linked some of their ids, and new ones.

    Only the graph between persons is solved: each known id stands for its stored label. That
    label is the smallest id of the person, so the smallest one of persons that merge, new ids
    included, is the label that a run over all edges gives. ``previous`` is null for new ids.
    """
    known = labels.select("id", "component")
    for end in ("src", "dst"):
        person = known.select(F.col("id").alias(end), F.col("component").alias("_person"))
        edges = edges.join(person, end, "left").withColumn(end, F.coalesce("_person", end)).drop("_person")
    merged = connected_components(edges.distinct())
    moved = merged.select(F.col("id").alias("component"), F.col("component").alias("_now"))
    old = known.join(moved, "component", "left").select("id", F.coalesce("_now", "component").alias("component"), F.col("component").alias("previous"))
    new = merged.join(known, "id", "left_anti").select("id", "component", F.lit(None).cast("string").alias("previous"))
    return old.unionByName(new)


def with_component_size(labels: DataFrame) -> DataFrame:
    """Adds ``size``: the number of ids in the id's component."""
    # Stored, so that the rows of a very large person can be split in the join.
    sizes = stored_lookup(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labels.join(sizes, "component").select("id", "component", "size")


def identity_vertices(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per id of each row; only position 0 carries the row's tags, so each row counts once."""
    rows = with_catalogue_name(log, catalogue)
    rows = rows.select("sessionid", all_user_ids().alias("ids"), standard_tags().alias("tags")).where(
        F.size("ids") > 0
    )
    exploded = rows.select("sessionid", F.posexplode("ids").alias("pos", "id"), "tags")
    return exploded.select(
        "sessionid",
        F.col("pos").cast("int").alias("pos"),
        "id",
        F.when(F.col("pos") == 0, F.col("tags")).otherwise(empty_tags()).alias("tags"),
    )


def row_components(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row with ids: its ``user_key`` and the ``component`` of its ids."""
    rows = log.select("sessionid", primary_user_key().alias("user_key"), all_user_ids().alias("ids")).where(
        F.size("ids") > 0
    )
    rows = rows.withColumn("first_id", F.get("ids", 0)).drop("ids")
    return rows.join(labels.withColumnRenamed("id", "first_id"), "first_id").select(
        "sessionid", "user_key", "component"
    )


def unified_profiles(log: DataFrame, catalogue: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``user_key, kind, tag, weight`` per person: summed tags (kind ``tag``) and member ids at 0 (kind ``id``).

    Rows without ids are left out. Business-area tags are not included.
    """
    if labels is None:
        labels = identity_labels(log)
    rows = with_catalogue_name(log, catalogue)
    rows = rows.select(all_user_ids().alias("ids"), standard_tags().alias("tags")).where(F.size("ids") > 0)
    per_first = (
        explode_tags(rows.select(F.get("ids", 0).alias("id"), "tags"), ["id"])
        .groupBy("id", "tag")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    tag_rows = (
        per_first.join(labels, "id")
        .groupBy("component", "tag")
        .agg(F.sum("weight").alias("weight"))
        .select(F.col("component").alias("user_key"), F.lit("tag").alias("kind"), "tag", "weight")
    )
    id_rows = labels.select(
        F.col("component").alias("user_key"), F.lit("id").alias("kind"), F.col("id").alias("tag"),
        F.lit(0).cast("long").alias("weight"),
    )
    return tag_rows.unionByName(id_rows)


def reach_frequency(log: DataFrame, labels: DataFrame) -> DataFrame:
    """``adorderid, exposures, persons, clicks``: how many persons saw an ad order how often, and their clicks.

    Rows without an order or a device id are left out, and so are persons who neither saw nor clicked the order.
    """
    shown, clicked = ((F.col("requestmode") == mode) & (F.col("iseffective") == 1) for mode in (2, 3))
    rows = rows_with_ids(log.where((F.col("adorderid") != 0) & (shown | clicked)), ["adorderid", "requestmode"])
    per_id = rows.groupBy("first_id", "adorderid").agg(
        F.count_if(F.col("requestmode") == 2).alias("exposures"), F.count_if(F.col("requestmode") == 3).alias("clicks"))
    per_person = per_id.join(labels.withColumnRenamed("id", "first_id"), "first_id").groupBy("component", "adorderid").agg(
        F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"))
    return per_person.groupBy("adorderid", "exposures").agg(F.count(F.lit(1)).alias("persons"), F.sum("clicks").alias("clicks")).select(
        "adorderid", "exposures", "persons", "clicks")


def component_size_histogram(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per group size: how many groups have it and how many log rows fall in them."""
    first_ids = rows_with_ids(log, []).groupBy("first_id").agg(F.count(F.lit(1)).alias("rows"))
    rows_per_comp = (
        first_ids.join(labels.withColumnRenamed("id", "first_id"), "first_id")
        .groupBy("component")
        .agg(F.sum("rows").alias("rows"))
    )
    comps = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    per_comp = comps.join(rows_per_comp, "component", "left").fillna(0, ["rows"])
    return per_comp.groupBy("size").agg(
        F.count(F.lit(1)).alias("components"), F.sum("rows").alias("rows")
    ).select(F.col("size").cast("long"), "components", F.col("rows").cast("long"))


def shared_id_hubs(log: DataFrame, k: int = 50) -> DataFrame:
    """Ids that share a row with more than ``k`` distinct other ids, with partner and row counts.

    An id has at most as many partners as its rows have other ids. Only ids for which
    that sum exceeds ``k`` are paired, so the pairs of ordinary ids are never shuffled.
    Pairs are formed within a row only (at most 15 ids, so at most 210 pairs per
    row) and made distinct before counting, so a placeholder id that touches
    millions of others is counted by a partial aggregation, never collected.
    """
    rows = log.select(F.array_distinct(all_user_ids()).alias("ids")).where(F.size("ids") > 0)
    held = rows.select(F.explode("ids").alias("id"), (F.size("ids") - 1).alias("others"))
    sums = held.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.sum("others").alias("others"))
    likely = stored_lookup(sums.where(F.col("others") > k).select("id", "rows"))
    pairs = (
        rows.where(F.size("ids") > 1)
        .select(F.explode("ids").alias("id"), "ids")
        .join(likely.select("id"), "id", "left_semi")
        .select("id", F.explode("ids").alias("other"))
        .where(F.col("id") != F.col("other"))
        .distinct()
    )
    partners = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") > k)
    return partners.join(likely, "id").select("id", "partners", "rows")


def placeholder_merges(log: DataFrame, k: int = 50, work_dir: str | None = None) -> DataFrame:
    """Persons that fall apart when hub ids (sharing rows with more than ``k`` other ids) are removed.

    Components are computed twice: over all ids, and over the ids left after
    dropping the hubs from every row. A person whose non-hub ids land in more
    than one component without the hubs was held together only through them.
    Rows with the same ids give the same links, so each different list of ids is
    numbered once and stored. The regrouping after the hub filter is then a bounded
    aggregation (at most 15 ids per list) on a stable key.
    Returns ``component, size, parts, hubs``.
    """
    spark = log.sparkSession
    folder = work_dir or run_dir(spark, "placeholder_merges")
    hubs = cut_lineage(shared_id_hubs(log, k).select("id"), folder)
    lists = rows_with_ids(log, []).select("ids").distinct()
    numbered = cut_lineage(lists.select(F.monotonically_increasing_id().alias("row"), "ids"), folder)
    exploded = numbered.select("row", F.posexplode("ids").alias("pos", "id"))
    kept = exploded.join(hubs, "id", "left_anti")
    left = kept.groupBy("row").agg(F.min_by("id", "pos").alias("first_id"), F.collect_set("id").alias("ids"))
    edges = left.select(F.col("first_id").alias("src"), F.explode("ids").alias("dst")).distinct()
    without = connected_components(edges).withColumnRenamed("component", "part")
    with_hubs = identity_labels(log)
    is_hub = with_hubs.join(hubs.withColumn("hub", F.lit(1)), "id", "left")
    per_person = (
        is_hub.join(without, "id", "left")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.count_distinct("part").alias("parts"),
            F.count("hub").alias("hubs"),
        )
    )
    return per_person.where((F.col("parts") > 1) & (F.col("hubs") > 0)).select(
        "component", F.col("size").cast("long"), F.col("parts").cast("long"), F.col("hubs").cast("long")
    )
