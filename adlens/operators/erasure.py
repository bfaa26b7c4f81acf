"""Erasing what stored tables hold under given device ids.

A store is a Parquet folder partitioned by day. Erasing scans only the columns with ids,
then rewrites the days that hold a requested id and leaves the files of all others alone.
The rewritten days are staged first. If a run breaks off while it replaces them, the next
run with the same staging folder puts the staged rows in place again, so nothing is lost.

A store on the same file system can take over the staged files themselves. Each row that
stays is then written once, and no staging folder keeps a row that a later request erases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.functions.time import wall_clock
from adlens.operators.profiles import profile_pairs
from adlens.workspace import cut_lineage, move_files, partition_folder, partition_folders, path_exists, write_by_day


def log_day() -> Column:
    """The day of a log row as text, null if its request time can't be read."""
    return F.date_format(wall_clock("requestdate"), "yyyy-MM-dd")


def profile_ids() -> Column:
    """The ids a stored profile holds: its key, and the members that its tags list with weight 0."""
    members = F.filter(profile_pairs(), lambda p: p["weight"] == 0)
    return F.concat(F.array("user_key"), F.transform(members, lambda p: p["tag"]))


def read_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The stored rows; ``schema`` has a ``day`` of type string."""
    return spark.read.schema(schema).parquet(store)


def on_days(days: list[str | None]) -> Column:
    """Whether a row's ``day`` is one of ``days``, so that a scan skips the folders of all others."""
    return F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() if None in days else F.lit(False))


def rows_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def stored_ids(requests: DataFrame, folder: str) -> DataFrame:
    """The different ids of ``requests``, stored under ``folder``: however many tables are searched for them, they are found once."""
    return cut_lineage(requests.where("id IS NOT NULL").select("id").distinct(), folder)


def erase(spark: SparkSession, store: str, schema: StructType, ids: Column, requests: DataFrame, staging: str, move: bool = False) -> None:
    """Remove the rows of ``store`` whose ``ids`` hold an ``id`` of ``requests``; all others stay, repeats included.

    Null ids ask for nothing. ``staging`` belongs to these requests alone: running them again is harmless.
    To search several stores, pass what ``stored_ids`` returns.
    With ``move`` the store takes over the staged files, which must be on its file system, instead of a copy of their rows.
    """
    if not path_exists(spark, f"{staging}/days/_SUCCESS"):
        _stage(spark, store, schema, ids, requests, staging)
    days = erased_per_day(spark, f"{staging}/days").collect()
    if not days:
        return
    staged = partition_folders(spark, f"{staging}/rows", "day")
    # Neither a dynamic overwrite nor a move replaces days that nothing is left of.
    bare = [f for f in (partition_folder(spark, "day", r["day"]) for r in days) if f not in staged]
    kept = read_store(spark, f"{staging}/rows", schema)
    if move:
        _take_over(kept, store, staged, bare, staging)
        return
    write_by_day(kept, store, "overwrite", partitionOverwriteMode="dynamic")
    _empty(kept, store, bare)


def _empty(kept: DataFrame, store: str, folders: list[str]) -> None:
    """Replace what ``folders`` of the store hold by no row of ``kept``."""
    for folder in folders:
        kept.drop("day").limit(0).write.mode("overwrite").parquet(f"{store}/{folder}")


def _take_over(kept: DataFrame, store: str, staged: list[str], bare: list[str], staging: str) -> None:
    """Empty the days that were ``staged`` and those left ``bare``, then move the staged files there.

    Once all are emptied, a mark says so: a run that broke off while it moved files only moves the others.
    """
    spark = kept.sparkSession
    if not path_exists(spark, f"{staging}/emptied/_SUCCESS"):
        _empty(kept, store, [*staged, *bare])
        spark.range(0).write.mode("overwrite").parquet(f"{staging}/emptied")
    for folder in staged:
        move_files(spark, f"{staging}/rows/{folder}", f"{store}/{folder}")


def _is_set(bits: str, position: str) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` holds the bit at ``position``."""
    byte = F.substring(bits, F.floor(F.col(position) / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col(position) % 8).cast("int")) == 1


def _stage(spark: SparkSession, store: str, schema: StructType, ids: Column, requests: DataFrame, staging: str) -> None:
    """Store the requests' effect: the rows that stay of each day they touch, and how many others it loses."""
    number = F.col("_metadata.row_index") + 1
    bucket, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    place = [F.col("_metadata.file_path").alias("_file"), bucket.alias("_bucket"), bit.alias("_bit")]
    # One row for each id that a row holds; a stored table of ids is broadcast only while it is small.
    held = read_store(spark, store, schema).select("day", *place, F.explode(ids).alias("id"))
    found = held.join(requests, "id", "left_semi")
    # A bitmap takes one bit for each stored row, so it can go to every task and whole rows are never shuffled.
    bits = found.repartition("_file", "_bucket").groupBy("day", "_file", "_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bits.toDF("_gone_day", "_gone_file", "_gone_bucket", "_bits").write.mode("overwrite").parquet(f"{staging}/bits")
    gone = spark.read.schema("_gone_day string, _gone_file string, _gone_bucket long, _bits binary").parquet(f"{staging}/bits")
    erased = gone.groupBy(F.col("_gone_day").alias("day")).agg(F.sum(F.bitmap_count("_bits")).alias("erased"))
    days = [r["day"] for r in erased.collect()]
    if days:
        rows = read_store(spark, store, schema).where(on_days(days)).select("*", *place)
        here = (F.col("_file") == F.col("_gone_file")) & (F.col("_bucket") == F.col("_gone_bucket"))
        kept = rows.join(F.broadcast(gone.drop("_gone_day")), here & _is_set("_bits", "_bit"), "left_anti")
        write_by_day(kept.select(*schema.fieldNames()), f"{staging}/rows", "overwrite")
    erased.write.mode("overwrite").parquet(f"{staging}/days")


def erased_per_day(spark: SparkSession, *paths: str) -> DataFrame:
    """``day, erased``: the rows that each day lost, as ``erase`` stored them in the folders ``days`` of its staging folders."""
    return spark.read.schema("day string, erased long").parquet(*paths)


def account(source: str, before: DataFrame, erased: DataFrame) -> DataFrame:
    """``source, day, rows, erased``: the rows of each day ``before``, and how many were erased since, by one or more runs."""
    gone = erased.groupBy(F.col("day").alias("_day")).agg(F.sum("erased").alias("_erased"))
    return before.join(gone, F.col("day").eqNullSafe(F.col("_day")), "left").select(
        F.lit(source).alias("source"), "day", "rows", F.coalesce("_erased", F.lit(0)).alias("erased"))
