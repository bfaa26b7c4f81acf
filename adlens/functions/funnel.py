"""Funnel indicator expressions over ad log columns.

Two definitions exist. The live one feeds every per-dimension report; the
alternative ("SQL") one feeds the rolled-up report. They differ on
``processnode > 3``, on whether a click also counts as an impression, and on
whether a win needs a bid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output order of the nine live metrics.
FUNNEL_COUNTS = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins"]
FUNNEL_MONEY = ["spend", "cost"]
FUNNEL_METRICS = FUNNEL_COUNTS + FUNNEL_MONEY

# The log columns that the live metrics read.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment",
]

# Output order of the alternative counts.
SQL_FUNNEL_COUNTS = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins", "billed_wins",
]


def _c(name: str) -> Column:
    return F.col(name)


def _billed() -> Column:
    return (_c("iseffective") == 1) & (_c("isbilling") == 1)


def live_conditions() -> dict[str, Column]:
    """Boolean condition per live count metric (request, delivery and auction)."""
    rm, pn = _c("requestmode"), _c("processnode")
    billed = _billed()
    return {
        "raw_requests": (rm == 1) & pn.isin(1, 2, 3),
        "valid_requests": (rm == 1) & pn.isin(2, 3),
        "ad_requests": (rm == 1) & (pn == 3),
        "impressions": rm.isin(2, 3) & (_c("iseffective") == 1),
        "clicks": (rm == 3) & (_c("iseffective") == 1),
        "bids": billed & (_c("isbid") == 1),
        "wins": billed & (_c("isbid") == 1) & (_c("iswin") == 1) & (_c("adorderid") != 0),
    }


def sql_conditions() -> dict[str, Column]:
    """Boolean condition per alternative count metric."""
    rm, pn = _c("requestmode"), _c("processnode")
    billed = _billed()
    return {
        "raw_requests": (rm == 1) & (pn >= 1),
        "valid_requests": (rm == 1) & (pn >= 2),
        "ad_requests": (rm == 1) & (pn == 3),
        "impressions": (rm == 2) & (_c("iseffective") == 1),
        "clicks": (rm == 3) & (_c("iseffective") == 1),
        "bids": billed & (_c("isbid") == 1),
        "wins": billed & (_c("iswin") == 1) & (_c("adorderid") != 0),
        "billed_wins": billed & (_c("iswin") == 1),
    }


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def live_flag_columns() -> list[Column]:
    """Per-row 0/1 indicators and money for the live definition."""
    conds = live_conditions()
    win = conds["wins"]
    cols = [flag(conds[m]).alias(m) for m in FUNNEL_COUNTS]
    cols.append(F.when(win, _c("winprice") / 1000.0).otherwise(F.lit(0.0)).alias("spend"))
    cols.append(F.when(win, _c("adpayment") / 1000.0).otherwise(F.lit(0.0)).alias("cost"))
    return cols


def _total(c: Column) -> Column:
    """The sum, 0 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0))


def live_metric_aggregates() -> list[Column]:
    """The nine live metrics as aggregate expressions.

    Prices are summed first and divided by 1000 once, so the result does not
    depend on the order rows are added in.
    """
    conds = live_conditions()
    win = conds["wins"]
    aggs = [_total(flag(conds[m])).alias(m) for m in FUNNEL_COUNTS]
    aggs.append((_total(F.when(win, _c("winprice")).otherwise(F.lit(0.0))) / 1000.0).alias("spend"))
    aggs.append((_total(F.when(win, _c("adpayment")).otherwise(F.lit(0.0))) / 1000.0).alias("cost"))
    return aggs


def sql_flag_columns() -> list[Column]:
    conds = sql_conditions()
    return [flag(conds[m]).alias(m) for m in SQL_FUNNEL_COUNTS]


def sql_metric_aggregates() -> list[Column]:
    conds = sql_conditions()
    return [_total(flag(conds[m])).alias(m) for m in SQL_FUNNEL_COUNTS]
