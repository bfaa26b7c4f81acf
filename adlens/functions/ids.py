"""Device identifier expressions: the primary user key and the full id list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

# The 15 device-id columns in priority order with the prefix each id gets:
# raw ids first, then their md5 forms, then their sha1 forms.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"), ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"), ("androididsha1", "AD"),
]

# Shared key of rows that carry no device id at all ("other").
NO_ID_KEY = "其他"


def _prefixed_ids() -> list[Column]:
    return [F.when(not_blank(c), F.concat(F.lit(p), F.col(c))) for c, p in ID_COLUMNS]


def primary_user_key() -> Column:
    """The first non-blank id with its prefix, else the shared placeholder key."""
    return F.coalesce(*_prefixed_ids(), F.lit(NO_ID_KEY))


def all_user_ids(ignore_ids: list[str] | None = None) -> Column:
    """Every non-blank prefixed id in priority order; repeats kept, may be empty.

    ``ignore_ids`` lists prefixed ids (for example known placeholder values)
    to leave out, so they cannot link unrelated users.
    """
    ids = F.array_compact(F.array(*_prefixed_ids()))
    if ignore_ids:
        ids = F.filter(ids, lambda x: ~x.isin(*ignore_ids))
    return ids
