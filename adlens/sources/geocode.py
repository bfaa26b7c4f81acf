"""Reverse-geocoder responses: status, business areas and POIs.

Each reader parses the bodies once and stores what it found in the shared folder. The
session settings of that moment apply, so that a body may repeat a key: it is
well-formed JSON, though Spark's parser refuses it by default.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import geocode as G
from adlens.workspace import cut_lineage, run_dir

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Of a repeated key the last value counts. Expressions must be built and run within the block."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def parsed_responses(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """The responses with ``parsed, succeeded, status, areas`` in place of their body.

    ``succeeded`` is true if the status is 1; ``areas`` are the business-area names in document order.
    """
    spark = responses.sparkSession
    with _repeated_keys_allowed(spark):
        docs = responses.withColumn("doc", G.parse_body(body_col)).drop(body_col)
        docs = docs.withColumn("status", G.status_code("doc"))
        found = docs.withColumns({
            "parsed": F.col("doc").isNotNull(),
            "succeeded": G.status_is_one("doc"),
            "areas": G.business_area_names("doc", "status"),
        })
        return cut_lineage(found.drop("doc"), run_dir(spark, "geocode"))


def business_areas(responses: DataFrame) -> DataFrame:
    """The responses with ``areas``, the names of their business areas, in place of their body."""
    return parsed_responses(responses).drop("parsed", "succeeded", "status")


def poi_rows(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object item of ``regeocode.pois`` in responses whose status is 1.

    Non-object items (bare numbers, arrays) are skipped; ``pos`` is the item's
    index in the array.
    """
    spark, keep = responses.sparkSession, keep or ["response_id"]
    with _repeated_keys_allowed(spark):
        docs = responses.select(*keep, G.parse_body("body").alias("doc"))
        pois = docs.select(*keep, F.when(G.status_is_one("doc"), G.poi_items("doc")).alias("pois"))
        # An outer explode keeps Spark from testing the array's size first, which would parse each body twice.
        items = pois.select(*keep, F.posexplode_outer("pois").alias("pos", "item"))
        rows = items.where(G.is_object(F.col("item"))).select(
            *keep,
            F.col("pos").cast("int").alias("pos"),
            G.poi_business_area(F.col("item")).alias("businessarea"),
            G.poi_type(F.col("item")).alias("type"),
        )
        return cut_lineage(rows, run_dir(spark, "pois"))


def read_geocode_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files of one JSON response per line as ``response_id, body``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("response_id"), F.col("value").alias("body")
    )
