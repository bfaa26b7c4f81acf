"""Erasure requests applied to the stored ad log and profile store as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.erasure import erase, stored_ids
from adlens.plans.erasure import accounted, staging, store_tables, stores
from adlens.streaming.jobs import run_available

REQUEST_SCHEMA = "request_id long, requested_at timestamp, id string"


def run_erasure(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every request in the Parquet files of ``source`` that no earlier run has applied to the stores under ``folder``.

    A batch that broke off runs again with the same requests and finds what it had staged, so a
    restart neither skips a request nor loses a row that stays.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        asked = stored_ids(batch, f"{folder}/staging/ids")
        for name, (path, schema, ids) in stores(folder).items():
            erase(spark, path, schema, ids, asked, staging(folder, name, batch_id), True)

    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source), "append", apply, f"{folder}/checkpoint")


def erase_user_data_stream(spark: SparkSession, base_dir: str, source: str, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the tables in the new folder ``folder``, apply all requests, and return ``source, day, rows, erased``."""
    before = store_tables(spark, base_dir, folder)
    run_erasure(spark, source, folder, max_files_per_trigger)
    return accounted(spark, folder, before)
