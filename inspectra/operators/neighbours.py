"""Listings beside those around them.

Coordinates become points in space, in metres from the earth's centre, and
space is cut into cubes as wide as the search distance.  Neighbours lie in the
same cube or in one of the 26 around it, at any latitude, so one equi-join on
cubes finds them.  Listings at one spot with one rating are a single row with
their number: a building full of them is no larger than its different ratings.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.session import materialize

EARTH_RADIUS = 6_371_000.0


def neighbour_ratings(listings: DataFrame, metres: float = 250.0) -> DataFrame:
    """Each listing's rating beside those within ``metres`` of it; ``listings`` has id, rating, latitude and longitude.

    Listings without coordinates are left out; those without a rating count as neighbours only.
    """
    placed = materialize(listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", F.col("rating").cast("double").alias("rating"), "latitude", "longitude"), "placed-listings")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = placed.groupBy("latitude", "longitude", "rating").agg(F.count(F.lit(1)).alias("n")).withColumns(
        {axis: EARTH_RADIUS * value for axis, value in point.items()})
    cube = lambda axis: F.floor(F.col(axis) / metres)
    around = lambda axis: F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1)).alias(f"c{axis}")
    here = spots.select("*", around("x")).select("*", around("y")).select("*", around("z")).alias("a")
    there = spots.select("rating", "n", *point, *[cube(axis).alias(f"c{axis}") for axis in point]).alias("b")
    chord = 2 * EARTH_RADIUS * sin(metres / (2 * EARTH_RADIUS))
    apart = sum(((F.col(f"a.{axis}") - F.col(f"b.{axis}")) ** 2 for axis in point), F.lit(0.0))
    met = here.join(there, [F.col(f"a.c{axis}") == F.col(f"b.c{axis}") for axis in point]).where(apart <= chord**2)
    own, other, n = F.col("a.rating"), F.col("b.rating"), F.col("b.n")
    total = lambda condition, value=n: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    sums = met.groupBy(*[F.col(f"a.{c}").alias(c) for c in ("latitude", "longitude", "rating")]).agg(
        F.sum(n).alias("all"), total(other.isNotNull()).alias("rated"), total(other.isNotNull(), n * other).alias("sum"),
        total(other < own).alias("n_lower"), total(other > own).alias("n_higher"))
    p, s = placed.alias("p"), sums.alias("s")
    same = (F.col("p.latitude") == F.col("s.latitude")) & (F.col("p.longitude") == F.col("s.longitude")) & F.col("p.rating").eqNullSafe(F.col("s.rating"))
    # A listing isn't its own neighbour.
    others = F.col("s.rated") - F.when(F.col("p.rating").isNotNull(), 1).otherwise(0)
    return p.join(s, same).select(
        "p.id", "p.rating", (F.col("s.all") - 1).alias("n_neighbours"),
        F.when(others > 0, (F.col("s.sum") - F.coalesce("p.rating", F.lit(0.0))) / others).alias("mean_rating"), "s.n_lower", "s.n_higher")
