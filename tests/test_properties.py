"""Laws the jobs must keep, approximation bounds, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.funnel import FUNNEL_METRICS, live_conditions
from adlens.functions.ids import all_user_ids, primary_user_key
from adlens.operators.funnel import funnel_report
from adlens.operators.tags import row_tags, with_catalogue_name
from adlens.plans import profiles, reports, tagging
from adlens.plans.models import click_propensity_model, impression_examples, is_holdout
from adlens.sources.app_dictionary import load_catalogue
from adlens.workspace import read_table

SF = "sf0.01"


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/{SF}"


def test_every_report_sums_to_the_totals(spark, base):
    totals = reports.funnel_totals(spark, base).first().asDict()
    assert totals["raw_requests"] >= totals["valid_requests"] >= totals["ad_requests"]
    assert totals["impressions"] >= totals["clicks"] and totals["bids"] >= totals["wins"]
    for job in (reports.region_funnel_report, reports.carrier_funnel_report, reports.network_funnel_report,
                reports.device_type_funnel_report, reports.app_funnel_report):
        sums = job(spark, base).agg(*[F.sum(m).alias(m) for m in FUNNEL_METRICS]).first().asDict()
        for m in FUNNEL_METRICS:
            assert sums[m] == pytest.approx(totals[m]), (job.__name__, m)


def _norm(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_reports_do_not_depend_on_partitioning(spark, base):
    log = read_table(spark, base, "ad_events")
    a = funnel_report(log, ["provincename", "cityname"])
    b = funnel_report(log.repartition(13, "sessionid"), ["provincename", "cityname"])
    assert _norm(a) == _norm(b)


def test_region_counts_cover_every_row(spark, base):
    total = read_table(spark, base, "ad_events").count()
    assert reports.region_counts_json(spark, base).agg(F.sum("ct")).first()[0] == total


def test_unified_profiles_conserve_tag_weight(spark, base):
    log = read_table(spark, base, "ad_events")
    catalogue = load_catalogue(read_table(spark, base, "app_dictionary"))
    with_ids = log.where(F.size(all_user_ids()) > 0)
    occurrences = row_tags(with_ids, catalogue).count()
    uni = profiles.unified_user_profiles(spark, base)
    assert uni.where(F.col("kind") == "tag").agg(F.sum("weight")).first()[0] == occurrences
    ids = uni.where(F.col("kind") == "id")
    assert ids.count() == ids.select("tag").distinct().count()


def test_profile_weights_equal_tag_occurrences(spark, base):
    prof = profiles.user_tag_profiles(spark, base)
    records = row_tags(read_table(spark, base, "ad_events"), load_catalogue(read_table(spark, base, "app_dictionary")),
                       read_table(spark, base, "geo_cells"))
    assert prof.agg(F.sum("weight")).first()[0] == records.count()


def _within(est, exact, rel=0.05, small=40, slack=2):
    return abs(est - exact) <= (slack if exact < small else rel * exact)


def test_approximate_tag_reach(spark, base):
    exact = {r.tag: (r.users, r.total_weight) for r in profiles.tag_reach(spark, base).collect()}
    est = {r.tag: (r.users, r.total_weight) for r in profiles.approx_tag_reach(spark, base).collect()}
    assert set(est) == set(exact)
    for tag, (users, weight) in exact.items():
        assert est[tag][1] == weight and _within(est[tag][0], users)


def test_approximate_quantiles_rank_bounds(spark, base):
    q = {r.adplatformproviderid: r for r in reports.approx_winprice_quantiles(spark, base).collect()}
    wins = read_table(spark, base, "ad_events").where(live_conditions()["wins"])
    values = {}
    for r in wins.select("adplatformproviderid", (F.col("winprice") / 1000).alias("p")).collect():
        values.setdefault(r.adplatformproviderid, []).append(r.p)
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[pid].wins == n
        for target, got in ((0.5, q[pid].p50), (0.9, q[pid].p90), (0.99, q[pid].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_top_keywords_are_ranked_counts(spark, base):
    top = tagging.top_keywords(spark, base).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all((a.ct, b.tag) >= (b.ct, a.tag) or a.ct > b.ct for a, b in zip(top, top[1:]))


def test_click_model_scores_holdout_impressions(spark, base):
    scored = click_propensity_model(spark, base)
    holdout = impression_examples(read_table(spark, base, "ad_events")).where(is_holdout())
    assert scored.count() == holdout.count()
    lo, hi = scored.agg(F.min("p_click"), F.max("p_click")).first()
    assert 0.0 < lo <= hi < 1.0


def test_click_model_tells_clicked_impressions(spark, data_root):
    """On held-out sessions the ranking beats chance clearly, and the mean prediction is near the click rate."""
    base = f"{data_root}/sf0.1"
    scored = click_propensity_model(spark, base).toPandas()
    log = read_table(spark, base, "ad_events")
    clicked = scored.sessionid.isin([r[0] for r in log.where("requestmode = 3").select("sessionid").distinct().collect()])
    ones = clicked.sum()
    auc = (scored.p_click.rank()[clicked].sum() - ones * (ones + 1) / 2) / (ones * (len(scored) - ones))
    assert auc >= 0.58 and scored.p_click.mean() == pytest.approx(clicked.mean(), rel=0.25)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [["provincename", "cityname"], ["ispname"], ["devicetype"]])
def test_reports_shuffle_once_and_prune_columns(spark, base, keys):
    plan = _plan(funnel_report(read_table(spark, base, "ad_events"), keys))
    assert plan.count("Exchange hashpartitioning") == 1
    read_schema = plan.split("ReadSchema: ")[-1].split("\n")[0]
    assert "sessionid" not in read_schema and "keywords" not in read_schema


def test_hot_keys_are_split_in_lookup_joins(spark):
    """One app with most rows: without a broadcast, the join with the stored lookup is split."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        log = spark.range(40000, numPartitions=8).select(
            F.when(F.col("id") % 10 < 8, "hot").otherwise(F.col("id").cast("string")).alias("appid"), F.rand(1).alias("x"))
        names = log.groupBy("appid").agg(F.lit("name").alias("appname"))
        joined = with_catalogue_name(log, names)
        assert joined.count() == 40000
        joined.write.format("noop").mode("overwrite").save()
        rows = joined.collect()
        assert len(rows) == 40000 and "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_cube_total_and_time_reports_agree_with_totals(spark, base):
    totals = reports.funnel_totals(spark, base).first().asDict()
    grand = reports.funnel_cube_report(spark, base).where(F.col("level") == 7).collect()
    assert len(grand) == 1
    for job in (reports.hourly_funnel, reports.daily_region_funnel, reports.daily_app_funnel):
        sums = job(spark, base).agg(*[F.sum(m).alias(m) for m in FUNNEL_METRICS]).first().asDict()
        for m in FUNNEL_METRICS:
            assert sums[m] == pytest.approx(totals[m]) and grand[0][m] == pytest.approx(totals[m]), (job.__name__, m)


def test_rollup_total_counts_every_alternative_flag(spark, base):
    total = reports.funnel_rollup_report(spark, base).where(F.col("level") == 3).first()
    flags = reports.sql_funnel_flags(spark, base).agg(*[F.sum(c).alias(c) for c in
                                                        ("raw_requests", "bids", "wins", "billed_wins")]).first()
    assert (total.raw_requests, total.bids, total.wins, total.billed_wins) == tuple(flags)
