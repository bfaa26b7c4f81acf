"""Erasure job: delete the data of device ids from the ad log and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from adlens.functions.ids import all_user_ids
from adlens.functions.schema import AD_LOG_SCHEMA
from adlens.operators import erasure as E
from adlens.workspace import cut_lineage, path_exists, read_table, run_dir, write_by_day

LOG_SCHEMA = StructType([*AD_LOG_SCHEMA.fields, StructField("day", StringType())])
PROFILE_SCHEMA = StructType([StructField(c, StringType()) for c in ("user_key", "tags", "day")])


def stores(folder: str) -> dict[str, tuple]:
    """The stored tables under ``folder``: path, schema and the ids that a row holds."""
    return {
        "ad_events": (f"{folder}/ad_events", LOG_SCHEMA, all_user_ids()),
        "profile_store": (f"{folder}/profile_store", PROFILE_SCHEMA, E.profile_ids()),
    }


def store_tables(spark: SparkSession, base_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write the ad log and the profile store under ``folder``, partitioned by day; returns their rows per day."""
    log = read_table(spark, base_dir, "ad_events").select(*AD_LOG_SCHEMA.fieldNames())
    tables = {"ad_events": log.withColumn("day", E.log_day()), "profile_store": read_table(spark, base_dir, "profile_store")}
    counts = {}
    for name, (path, schema, _) in stores(folder).items():
        write_by_day(tables[name].select(*schema.fieldNames()), path)
        counts[name] = cut_lineage(E.rows_per_day(E.read_store(spark, path, schema)), f"{folder}/counts")
    return counts


def staging(folder: str, name: str, batch: int | str) -> str:
    """Where a ``batch`` of requests prepares its changes of the stored table ``name``."""
    return f"{folder}/staging/{name}/{batch}"


def accounted(spark: SparkSession, folder: str, before: dict[str, DataFrame]) -> DataFrame:
    """Rows of each stored table and day, and how many of them all batches of requests erased."""
    asked = path_exists(spark, f"{folder}/staging")  # not if no request ever came
    ad_log, profiles = (
        E.account(name, rows, E.erased_per_day(spark, *([f"{staging(folder, name, '*')}/days"] if asked else [])))
        for name, rows in before.items())
    return ad_log.unionByName(profiles)


def erase_user_data(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Erase what day-partitioned copies of the ad log and the profile store hold under the ``id`` s of ``requests``.

    Returns ``source, day, rows, erased`` for each day stored before.
    """
    folder = run_dir(spark, "erase_user_data")
    before = store_tables(spark, base_dir, folder)
    asked = E.stored_ids(requests, f"{folder}/staging/ids")
    for name, (path, schema, ids) in stores(folder).items():
        E.erase(spark, path, schema, ids, asked, staging(folder, name, 0), move=True)
    return accounted(spark, folder, before)
