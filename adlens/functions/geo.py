"""Geohash cells and coordinate parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import java_double

# The standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Bounding box of the service area, inclusive: latitude 3..54, longitude 73..135.
SERVICE_BOX = (3.0, 54.0, 73.0, 135.0)


def _spread_bits(v: Column) -> Column:
    """Move bit i of a 16-bit integer to bit 2i (the "Morton" spreading steps)."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask).cast("long"))
    return v


def geohash(lat: Column | str, lon: Column | str, precision: int = 6) -> Column:
    """Standard geohash of a point, computed with integer bit arithmetic.

    Each axis is quantised to ``5 * precision / 2`` bits, the bits are
    interleaved starting with longitude's highest (a Morton code), and each
    group of 5 bits indexes the base-32 alphabet. Precision is at most 6 here,
    which keeps every axis within 16 bits. No Python runs per row.
    """
    if not 1 <= precision <= 6:
        raise ValueError("precision must be between 1 and 6")
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    x = F.least(F.floor((lon + 180.0) / 360.0 * float(1 << lon_bits)), F.lit((1 << lon_bits) - 1)).cast("long")
    y = F.least(F.floor((lat + 90.0) / 180.0 * float(1 << lat_bits)), F.lit((1 << lat_bits) - 1)).cast("long")
    if lon_bits == lat_bits:
        code = F.shiftleft(_spread_bits(x), 1).bitwiseOR(_spread_bits(y))
    else:
        code = _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1))
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        alphabet.substr(F.shiftright(code, total_bits - 5 * (i + 1)).bitwiseAND(31).cast("int") + 1, F.lit(1))
        for i in range(precision)
    ]
    return F.concat(*chars)


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float] = SERVICE_BOX) -> Column:
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def log_point(swapped: bool = True) -> tuple[Column, Column]:
    """(latitude, longitude) of a log row; unparsable text reads as 0.

    The feed writes longitude into ``lat`` and latitude into ``long``; with
    ``swapped`` (the default) the columns are read that way round.
    """
    if swapped:
        return java_double("long"), java_double("lat")
    return java_double("lat"), java_double("long")
