"""Identity resolution and friend-graph jobs built on distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.time import wall_clock
from adlens.operators import identity as ID
from adlens.operators.attribution import credited_clicks
from adlens.operators.graph import connected_components
from adlens.plans.sql import ALL_USER_IDS_SQL, PRIMARY_USER_KEY_SQL, TAGGED_ROWS_SQL, wall_clock_sql
from adlens.sources.app_dictionary import load_catalogue
from adlens.workspace import materialize, read_table, run_dir


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def identity_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vertex per id of each row; position 0 carries the row's tags."""
    catalogue = load_catalogue(read_table(spark, base_dir, "app_dictionary"))
    return ID.identity_vertices(_log(spark, base_dir), catalogue)


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edges from each row's first id to all of its ids."""
    return ID.identity_edges(_log(spark, base_dir))


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id: its person label (smallest linked id) and the person's number of ids."""
    return ID.with_component_size(ID.identity_labels(_log(spark, base_dir)))


def daily_person_labels(spark: SparkSession, base_dir: str, day: str = "2026-03-07") -> DataFrame:
    """Person labels after the rows of ``day`` were folded into the stored labels of all earlier days.

    Returns ``id, component, previous``. Later days are left out; rows without a readable day count as stored.
    """
    folder = run_dir(spark, "daily_person_labels")
    log = _log(spark, base_dir).withColumn("day", F.to_date(wall_clock("requestdate")))
    earlier = log.where(F.col("day").isNull() | (F.col("day") < F.lit(day).cast("date")))
    stored = materialize(ID.identity_labels(earlier), f"{folder}/before")
    today = ID.identity_edges(log.where(F.col("day") == F.lit(day).cast("date")))
    return materialize(ID.fold_in(stored, today), f"{folder}/after")


def campaign_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many persons each ad order reached across their devices, by how often they saw it."""
    log = _log(spark, base_dir)
    return ID.reach_frequency(log, ID.identity_labels(log))


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad click with the last impression of its order that the person saw in the 24 hours before."""
    log = _log(spark, base_dir)
    return credited_clicks(log, ID.identity_labels(log), run_dir(spark, "click_attribution"))


def row_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with ids: its user key and person label."""
    log = _log(spark, base_dir)
    return ID.row_components(log, ID.identity_labels(log))


def component_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of person sizes: groups and log rows per size."""
    log = _log(spark, base_dir)
    return ID.component_size_histogram(log, ID.identity_labels(log))


def shared_id_hubs(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Ids sharing rows with more than ``k`` other ids (placeholders that merge people)."""
    return ID.shared_id_hubs(_log(spark, base_dir), k)


def identity_placeholder_merges(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Persons held together only through hub ids such as placeholders, to audit over-merging."""
    return ID.placeholder_merges(_log(spark, base_dir), k)


def contact_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend groups: each contact or link end labelled by the smallest id of its group."""
    contacts = read_table(spark, base_dir, "contacts")
    links = read_table(spark, base_dir, "contact_links")
    return connected_components(links.select("src", "dst"), contacts.select("id"))


def contact_group_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per friend group with contacts: its size and members (id, name, age) sorted by id.

    The member list is the job's output: it is collected per group, and groups
    are bounded by the contact graph's friend circles.
    """
    contacts = read_table(spark, base_dir, "contacts")
    labels = contact_components(spark, base_dir)
    members = contacts.join(labels, "id").select(
        "component", F.struct(F.col("id"), F.col("name"), F.col("age")).alias("m")
    )
    return members.groupBy("component").agg(
        F.count(F.lit(1)).cast("int").alias("size"), F.sort_array(F.collect_list("m")).alias("members")
    )


# Reference SQL for the jobs above. Components are the transitive closure of the
# undirected edges (a recursive query), labelled by the smallest reachable id.
ROW_IDS_SQL = f"SELECT sessionid, {PRIMARY_USER_KEY_SQL} AS user_key, {ALL_USER_IDS_SQL} AS ids FROM ad_events"
IDENTITY_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({ROW_IDS_SQL}) WHERE len(ids) > 0"


def components_sql(edges_sql: str, vertices_sql: str | None = None) -> str:
    """``id, component`` by reachability over ``edges_sql`` (columns src, dst)."""
    extra = f"UNION SELECT id, id FROM ({vertices_sql})" if vertices_sql else ""
    return f"""
  WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM ({edges_sql}) UNION SELECT dst, src FROM ({edges_sql})
                       UNION SELECT src, src FROM ({edges_sql}) UNION SELECT dst, dst FROM ({edges_sql}) {extra}),
       r(id, c) AS (SELECT a, b FROM e UNION SELECT r.id, e.b FROM r JOIN e ON r.c = e.a)
  SELECT id, min(c) AS component FROM r GROUP BY id
"""


IDENTITY_LABELS_SQL = components_sql(IDENTITY_EDGES_SQL)
IDENTITY_COMPONENTS_SQL = f"""
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM ({IDENTITY_LABELS_SQL})
"""
ROW_COMPONENTS_SQL = f"""
SELECT r.sessionid, r.user_key, l.component
FROM ({ROW_IDS_SQL}) r JOIN ({IDENTITY_LABELS_SQL}) l ON r.ids[1] = l.id WHERE len(r.ids) > 0
"""
COMPONENT_SIZE_HISTOGRAM_SQL = f"""
WITH l AS ({IDENTITY_COMPONENTS_SQL}),
     rc AS (SELECT l.component, count(*) AS rows FROM ({ROW_IDS_SQL}) r JOIN l ON r.ids[1] = l.id
            WHERE len(r.ids) > 0 GROUP BY l.component),
     c AS (SELECT DISTINCT component, size FROM l)
SELECT CAST(c.size AS BIGINT) AS size, count(*) AS components, CAST(coalesce(sum(rc.rows), 0) AS BIGINT) AS rows
FROM c LEFT JOIN rc ON c.component = rc.component GROUP BY c.size
"""
SHARED_ID_HUBS_SQL = f"""
WITH r AS (SELECT list_distinct(ids) AS ids FROM ({ROW_IDS_SQL}) WHERE len(ids) > 0),
     p AS (SELECT DISTINCT id, other FROM (SELECT id, unnest(ids) AS other FROM (SELECT unnest(ids) AS id, ids FROM r))
           WHERE id <> other),
     n AS (SELECT id, count(*) AS rows FROM (SELECT unnest(ids) AS id FROM r) GROUP BY id)
SELECT p.id, count(*) AS partners, any_value(n.rows) AS rows FROM p JOIN n ON p.id = n.id
GROUP BY p.id HAVING count(*) > 50
"""
IDENTITY_VERTICES_SQL = f"""
SELECT sessionid, CAST(pos AS INTEGER) AS pos, id, CASE WHEN pos = 0 THEN tags ELSE []::VARCHAR[] END AS tags
FROM (SELECT sessionid, unnest(range(len(ids))) AS pos, unnest(ids) AS id, tags
      FROM ({TAGGED_ROWS_SQL}) WHERE len(ids) > 0)
"""
UNIFIED_USER_PROFILES_SQL = f"""
WITH l AS ({IDENTITY_LABELS_SQL}),
     t AS (SELECT ids[1] AS first_id, unnest(tags) AS tag FROM ({TAGGED_ROWS_SQL}) WHERE len(ids) > 0)
SELECT l.component AS user_key, 'tag' AS kind, t.tag, count(*) AS weight
FROM t JOIN l ON t.first_id = l.id GROUP BY l.component, t.tag
UNION ALL
SELECT component, 'id', id, CAST(0 AS BIGINT) FROM l
"""
CONTACT_COMPONENTS_SQL = components_sql("SELECT src, dst FROM contact_links", "SELECT id FROM contacts")


def _edges_of_days_sql(condition: str) -> str:
    rows = f"SELECT {ALL_USER_IDS_SQL} AS ids, CAST({wall_clock_sql('requestdate')} AS DATE) AS day FROM ad_events"
    return f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({rows}) WHERE len(ids) > 0 AND ({condition})"


DAILY_PERSON_LABELS_SQL = f"""
SELECT a.id, a.component, b.component AS previous
FROM ({components_sql(_edges_of_days_sql("day IS NULL OR day <= DATE '2026-03-07'"))}) a
LEFT JOIN ({components_sql(_edges_of_days_sql("day IS NULL OR day < DATE '2026-03-07'"))}) b ON a.id = b.id
"""
_PERSON_EVENTS_SQL = f"""
SELECT e.*, l.component AS person
FROM (SELECT row_number() OVER () AS event, sessionid, adorderid, requestmode, {wall_clock_sql('requestdate')} AS at,
             {ALL_USER_IDS_SQL} AS ids FROM ad_events WHERE requestmode IN (2, 3) AND iseffective = 1) e
LEFT JOIN ({IDENTITY_LABELS_SQL}) l ON e.ids[1] = l.id
"""
CAMPAIGN_REACH_FREQUENCY_SQL = f"""
SELECT adorderid, exposures, count(*) AS persons, CAST(sum(clicks) AS BIGINT) AS clicks
FROM (SELECT adorderid, person, count(*) FILTER (requestmode = 2) AS exposures, count(*) FILTER (requestmode = 3) AS clicks
      FROM ({_PERSON_EVENTS_SQL}) WHERE adorderid <> 0 AND person IS NOT NULL GROUP BY ALL)
GROUP BY adorderid, exposures
"""
CLICK_ATTRIBUTION_SQL = f"""
WITH e AS MATERIALIZED ({_PERSON_EVENTS_SQL}),
     m AS (SELECT c.event, i.sessionid, i.at,
                  row_number() OVER (PARTITION BY c.event ORDER BY i.at DESC, i.sessionid) AS nth
           FROM e c JOIN e i ON c.person = i.person AND c.adorderid = i.adorderid AND i.at <= c.at AND i.at >= c.at - INTERVAL 24 HOUR
           WHERE c.requestmode = 3 AND i.requestmode = 2 AND c.adorderid <> 0)
SELECT c.sessionid, c.adorderid, c.at AS clicked_at, m.sessionid AS shown_sessionid, m.at AS shown_at
FROM e c LEFT JOIN m ON c.event = m.event AND m.nth = 1 WHERE c.requestmode = 3
"""
