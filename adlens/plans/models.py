"""Click propensity: a logistic regression over impression context, trained with Spark ML.

Examples are impressions; the label says whether the same session was clicked.
Labels come from a distinct list of clicked sessions joined back to the
impressions (a partial aggregation and an equi-join, so a degenerate session
id with many rows is split by adaptive skew handling rather than collected).
Features are hashed categorical context and the hour of day; the
model is fitted on the JVM by MLlib, so no row passes through Python. The
examples are written once to the shared folder before fitting, because the
optimizer reads them on every iteration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.time import wall_clock
from adlens.workspace import cut_lineage, read_table, run_dir

CATEGORICAL = ["slot", "network", "carrier", "app", "device", "client", "province", "hour"]


def impression_examples(log: DataFrame) -> DataFrame:
    """Impressions with their context features and ``label`` (1 when the session was clicked)."""
    clicked = log.where(F.col("requestmode") == 3).select("sessionid").distinct().withColumn("label", F.lit(1.0))
    shown = log.where(F.col("requestmode") == 2).select(
        "sessionid",
        F.col("adspacetype").cast("string").alias("slot"),
        F.upper(F.coalesce(F.col("networkmannername"), F.lit(""))).alias("network"),
        F.coalesce(F.col("ispname"), F.lit("")).alias("carrier"),
        F.coalesce(F.col("appid"), F.lit("")).alias("app"),
        F.col("devicetype").cast("string").alias("device"),
        F.col("client").cast("string").alias("client"),
        F.coalesce(F.col("provincename"), F.lit("")).alias("province"),
        F.coalesce(F.hour(wall_clock("requestdate")).cast("string"), F.lit("?")).alias("hour"),
    )
    # Category values get a prefix so an empty value still names a feature.
    named = shown.select("sessionid", *[F.concat(F.lit("v:"), F.col(c)).alias(c) for c in CATEGORICAL])
    return named.join(clicked, "sessionid", "left").fillna(0.0, ["label"])


def is_holdout(session: str = "sessionid") -> F.Column:
    """Sessions whose id ends in ``e`` or ``f`` are held out from training."""
    return F.col(session).rlike("[ef]$")


def click_model_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    # Hashing needs no list of the values, which grows with the number of apps.
    return Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=1 << 16),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def click_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted click chance ``p_click`` for every held-out impression (``sessionid, p_click``)."""
    # Fitting passes over the examples many times; they are built once and stored.
    folder = run_dir(spark, "click_propensity_model")
    examples = cut_lineage(impression_examples(read_table(spark, base_dir, "ad_events")), folder)
    train = examples.where(~is_holdout())
    holdout = examples.where(is_holdout())
    # A fitted model holds its training summary and with it the session, which can't be sent to tasks once the
    # session has observed a metric. The stored model has no summary.
    click_model_pipeline().fit(train).write().save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(holdout)
    return scored.select("sessionid", vector_to_array("probability")[1].alias("p_click"))
