"""Radius and nearest-neighbour joins on a sphere by equality of grid places.

Centres are sorted by radius into levels; a level's rows are ``2 ** level`` degrees tall, at least the radius, and
each row is cut into as many columns as keep one at least a radius wide at that latitude.  A centre is dealt to the
nine places around it and joined with the points of exactly these places, so neither side is broadcast and none is
compared with all of the other.
"""

from __future__ import annotations

from math import degrees, floor, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import EARTH_RADIUS_M, sphere_distance
from meridian.session import stored

WHOLE_SPHERE = 8  # 2 ** 8 degrees hold every distance
SQUARE_DEGREES = 41253  # of the whole sphere


def _row(lat: Column, level: Column) -> Column:
    return F.floor(lat / F.pow(F.lit(2.0), level))


def _columns(row: Column, level: Column) -> Column:
    """How many columns a row has: one where a circle around a point of it may hold the pole."""
    tall = F.pow(F.lit(2.0), level)
    top = F.greatest(F.abs(row - 1), F.abs(row + 2)) * tall
    wide = F.degrees(F.asin(F.sin(F.radians(tall)) / F.cos(F.radians(top))))
    return F.when(top + tall >= 90, F.lit(1)).otherwise(F.greatest(F.lit(1), F.floor(360 / wide))).cast("bigint")


def _column(lng: Column, columns: Column) -> Column:
    return F.floor(F.pmod(lng, F.lit(360.0)) / 360 * columns)


def within_reach(points: DataFrame, centres: DataFrame, radius_m: str) -> DataFrame:
    """Every pair of a point and a centre strictly nearer than the centre's ``radius_m``, with ``distance``.

    ``points`` has ``lng`` and ``lat``, ``centres`` ``c_lng`` and ``c_lat``; the other columns must differ.  Rows without
    coordinates and centres without a positive radius take part in no pair.
    """
    reach = F.least(F.col(radius_m) * (degrees(1 / EARTH_RADIUS_M) * 1.0001), F.lit(180.0))
    level = F.greatest(F.lit(-30), F.ceil(F.log2(reach))).cast("int")
    usable = centres.filter((F.col(radius_m) > 0) & F.col("c_lng").isNotNull() & F.col("c_lat").isNotNull())
    usable = usable.withColumn("_level", level)
    levels = sorted(r[0] for r in usable.select("_level").distinct().collect())  # at most 39
    placed = (usable.withColumn("_home", _row(F.col("c_lat"), F.col("_level")))
              .withColumn("_row", F.explode(F.array(*[F.col("_home") + d for d in (-1, 0, 1)])))
              .withColumn("_columns", _columns(F.col("_row"), F.col("_level")))
              .withColumn("_at", _column(F.col("c_lng"), F.col("_columns")))
              .withColumn("_column", F.explode(F.array_distinct(F.array(
                  *[F.pmod(F.col("_at") + d, F.col("_columns")) for d in (-1, 0, 1)]))))
              .drop("_home", "_columns", "_at"))
    here = (points.filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
            .withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
            .withColumn("_row", _row(F.col("lat"), F.col("_level")))
            .withColumn("_column", _column(F.col("lng"), _columns(F.col("_row"), F.col("_level")))))
    distance = sphere_distance(F.col("lng"), F.col("lat"), F.col("c_lng"), F.col("c_lat"))
    return (here.join(placed, ["_level", "_row", "_column"]).drop("_level", "_row", "_column")
            .withColumn("distance", distance).filter(F.col("distance") < F.col(radius_m)))


def nearest_centre(points: DataFrame, centres: DataFrame, centre_id: str) -> DataFrame:
    """``points`` with the columns of the nearest centre and its ``distance``; the smaller ``centre_id`` wins a tie.

    The search goes in rings, the first about as wide as the mean distance between centres: points without a
    centre there are looked at again with four times the radius, so most points meet few centres.  Points without
    coordinates, and all points where there is no centre, are left out.
    """
    left = stored(points.filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
                  .withColumn("_point", F.monotonically_increasing_id()), "nearest-points")
    found = None
    first = floor(log2(sqrt(SQUARE_DEGREES / max(1, centres.count()))))
    for level in range(first, WHOLE_SPHERE + 2, 2):
        ring = centres.withColumn("_reach", F.lit(2.0 ** level / degrees(1 / EARTH_RADIUS_M)))
        best = F.min(F.struct("distance", centre_id, *[c for c in centres.columns if c != centre_id]))
        near = stored(within_reach(left.select("_point", "lng", "lat"), ring, "_reach").groupBy("_point")
                      .agg(best.alias("_best")).join(left, "_point").select(*left.columns, "_best.*"), "nearest-found")
        found = near if found is None else found.unionByName(near)
        left = stored(left.join(near.select("_point"), "_point", "left_anti"), "nearest-points")
        if left.isEmpty():
            break
    return found.drop("_point")
