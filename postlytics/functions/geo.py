"""Geographic rules: the North America box, grid cells and coordinate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# North America box: longitude -168.48 to -50.36, latitude 13.23 to 72.76,
# edges included.
NA_MIN_LON, NA_MAX_LON = -168.48, -50.36
NA_MIN_LAT, NA_MAX_LAT = 13.23, 72.76


def point_in_box(lat: Column, lon: Column) -> Column:
    return (lon.between(F.lit(NA_MIN_LON), F.lit(NA_MAX_LON))
            & lat.between(F.lit(NA_MIN_LAT), F.lit(NA_MAX_LAT)))


def rect_overlaps_box(min_lat: Column, max_lat: Column, min_lon: Column, max_lon: Column) -> Column:
    """A bounding rectangle overlaps the box, touching included."""
    return ((min_lon <= F.lit(NA_MAX_LON)) & (max_lon >= F.lit(NA_MIN_LON))
            & (min_lat <= F.lit(NA_MAX_LAT)) & (max_lat >= F.lit(NA_MIN_LAT)))


def float_in_box(location: Column) -> Column:
    """The float location lies in the box, comparing the float values."""
    lat, lon = location["lat"], location["lon"]
    return (lon >= F.lit(NA_MIN_LON).cast("float")) & (lon <= F.lit(NA_MAX_LON).cast("float")) \
        & (lat >= F.lit(NA_MIN_LAT).cast("float")) & (lat <= F.lit(NA_MAX_LAT).cast("float"))


def grid_cell(value: Column, cell: float) -> Column:
    return F.floor(value.cast("double") / F.lit(float(cell))).cast("int")


def two_decimals(value: Column) -> Column:
    """Fixed two-decimal text, half away from zero from the float's exact value.

    The float widens exactly to a decimal, so ties such as -80.125 round
    away from zero ('-80.13'); a negative value keeps its sign ('-0.00').
    """
    exact = value.cast("double").cast("decimal(38,20)")
    rounded = F.round(exact, 2).cast("decimal(38,2)")
    text = F.format_string("%s", rounded)
    negative_zero = (value < 0) & (rounded == 0)
    return F.when(negative_zero, F.lit("-0.00")).otherwise(text)


def shortest_float_text(value: Column) -> Column:
    """Shortest decimal that reads back as the same float ('0.0', '4.0E-4').

    Spark renders a float this way when casting it to string; -0.0 is
    written as 0.0.
    """
    text = value.cast("string")
    return F.when(value == 0, F.lit("0.0")).otherwise(text)
