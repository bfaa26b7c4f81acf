"""Per-row tag expressions. Each returns ``array<string>``; every tag weighs 1.

Taggers that need a lookup (the app catalogue, the business-area cache) take
the name of a column that a join has already attached to the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, not_blank, utf16_length


def empty_tags() -> Column:
    """An empty ``array<string>``: a row with no tags from a tagger."""
    return F.array().cast("array<string>")


def ad_slot_tags() -> Column:
    """``LC`` + slot type (two digits for 1-9, plain digits above), then ``LN`` + slot name.

    A slot type of 0 or below gets no ``LC`` tag.
    """
    t = F.col("adspacetype")
    lc = (
        F.when((t >= 1) & (t <= 9), F.format_string("LC%02d", t))
        .when(t > 9, F.concat(F.lit("LC"), t.cast("string")))
    )
    ln = F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return F.array_compact(F.array(lc, ln))


def app_tag(catalogue_name: str = "catalogue_appname", uniform_prefix: bool = False) -> Column:
    """``APP`` + logged name; if blank, ``App`` + catalogue name (even empty), else ``App`` + appid.

    ``catalogue_name`` is the column holding the joined catalogue name, NULL when
    the app id is not listed. ``uniform_prefix`` uses ``APP`` for both cases.
    """
    fallback_prefix = "APP" if uniform_prefix else "App"
    return F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname"))).otherwise(
        F.concat(F.lit(fallback_prefix), F.coalesce(F.col(catalogue_name), F.col("appid")))
    )


def area_tags(fix_province: bool = False) -> Column:
    """``ZP`` + province and ``ZC`` + city.

    By default the province tag is given only when the province is blank, as the
    profile job has always done (a NULL province gives plain ``ZP``);
    ``fix_province`` tags non-blank provinces instead.
    """
    prov, city = F.col("provincename"), F.col("cityname")
    if fix_province:
        zp = F.when(not_blank(prov), F.concat(F.lit("ZP"), prov))
    else:
        zp = F.when(is_blank(prov), F.concat(F.lit("ZP"), F.coalesce(prov, F.lit(""))))
    zc = F.when(not_blank(city), F.concat(F.lit("ZC"), city))
    return F.array_compact(F.array(zp, zc))


def channel_tag() -> Column:
    """``CN`` + the ad platform provider id in decimal."""
    return F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))


def device_tags() -> Column:
    """Three codes: client system, network type (case-folded) and carrier; NULL takes the else code."""
    client = F.col("client")
    client_code = (
        F.when(client == 1, "D00010001").when(client == 2, "D00010002").when(client == 3, "D0001003")
        .otherwise("D0001004")
    )
    net = F.upper(F.col("networkmannername"))
    net_code = (
        F.when(net == "WIFI", "D00020001").when(net == "4G", "D00020002").when(net == "3G", "D00020003")
        .when(net == "2G", "D00020004").otherwise("D00020005")
    )
    isp = F.col("ispname")
    isp_code = (
        F.when(isp == "移动", "D00030001").when(isp == "联通", "D00030002").when(isp == "电信", "D00030003")
        .otherwise("D00030004")
    )
    return F.array(client_code, net_code, isp_code)


def keyword_tags(min_len: int = 3, max_len: int = 8) -> Column:
    """``K`` + each pipe-separated keyword of 3 to 8 UTF-16 units, in order, repeats kept.

    Empty tokens (including trailing ones) are too short to qualify, so a plain
    split gives the same tags as one that drops trailing empties.
    """
    words = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|")

    def fits(w: Column) -> Column:
        # A word has between its code-point count and twice that in UTF-16 units,
        # so only words of max_len code points or fewer need the exact count.
        n = F.length(w)
        return F.when((n * 2 < min_len) | (n > max_len), F.lit(False)).otherwise(
            utf16_length(w).between(min_len, max_len)
        )

    kept = F.filter(words, fits)
    return F.transform(kept, lambda w: F.concat(F.lit("K"), w))


def business_area_tags(areas_col: str = "areas") -> Column:
    """One unprefixed tag per cached business area of the row's cell; empty when unknown."""
    return F.coalesce(F.col(areas_col), empty_tags())
