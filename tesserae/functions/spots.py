"""Spot and grid expressions: ``x_y`` text to integers, grid snapping and bin keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two optionally signed integers joined by a single underscore.
SPOT_PATTERN = r"^([+-]?[0-9]+)_([+-]?[0-9]+)$"


def spot_x(spot: Column) -> Column:
    """x of an ``x_y`` spot, null when the text is not two integers."""
    return F.regexp_extract(spot, SPOT_PATTERN, 1).try_cast("bigint")


def spot_y(spot: Column) -> Column:
    return F.regexp_extract(spot, SPOT_PATTERN, 2).try_cast("bigint")


def spot_parses(spot: Column) -> Column:
    return spot.rlike(SPOT_PATTERN) & spot_x(spot).isNotNull() & spot_y(spot).isNotNull()


def snap(v: Column, width: int = 50) -> Column:
    """Lower grid corner ``v - (v mod width)`` with floor semantics for negatives."""
    return v - F.pmod(v, F.lit(width).cast("bigint"))


def grid_index(v: Column, origin: Column, width: int = 50) -> Column:
    """``floor((v - origin) / width)`` as bigint."""
    return F.floor((v - origin) / F.lit(width)).cast("bigint")


def bin_key(cx: Column, cy: Column) -> Column:
    """Bin text ``cx_cy``."""
    return F.concat_ws("_", cx.cast("string"), cy.cast("string"))
