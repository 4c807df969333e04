"""Nearest neighbours on a sphere, found through cubes whose size follows the density of the points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.distance import EARTH_RADIUS_KM, kilometres
from waypoint.sources.tables import stored

PLACE = ["latitude", "longitude"]
CUBE = ["level", "x", "y", "z"]
# Level 0 is one cube around the whole unit sphere; each further level halves
# the edge, down to about 6 m on Earth. Smaller cubes could not make up for
# distances being rounded to metres.
FINEST_LEVEL = 22
# Places that one task compares with the candidates around them. Each meets dozens, so a
# small file of places is much work, which Spark would leave to the task that reads the file.
PLACES_PER_TASK = 5000


def one_place(points: DataFrame) -> DataFrame:
    """Spell each place one way: longitude 180 for -180, and 0 at the poles."""
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    return points.withColumn("longitude", longitude)


def _in_cubes(places: DataFrame, level: Column) -> DataFrame:
    """Add the cube of `level` (a column, or a generator of several levels) that holds each place."""
    phi, theta = F.radians("latitude"), F.radians("longitude")
    leveled = places.withColumn("level", level)
    index = lambda on_axis: F.floor((on_axis + 2) / 4 * F.pow(F.lit(2.0), F.col("level"))).cast("int")
    return leveled.withColumns({"x": index(F.cos(phi) * F.cos(theta)), "y": index(F.cos(phi) * F.sin(theta)), "z": index(F.sin(phi))})


def nearest(points: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each point its `k` nearest candidates other than itself: id, rank, neighbour, distance_m.

    Both tables hold id, latitude and longitude, with unique ids. Equal
    distances in whole metres go by the smaller id. A point gets fewer than
    `k` rows only if there are fewer other candidates.

    A place whose own cube holds more than `k` candidates has its nearest ones
    within that cube's diagonal, so within the 27 cubes of twice the edge around it.
    Taking the smallest such cube keeps the comparisons per candidate
    bounded however the candidates are spread. Points and candidates that
    share a place are compared once, by place. Points that are no candidates
    (say, many in one remote yard) each meet all candidates around the first cube that holds enough.
    """
    wanted = k + 1  # a point may find itself
    points, candidates = one_place(points), one_place(candidates)
    smallest = Window.partitionBy(*PLACE).orderBy("id")
    few = candidates.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= wanted)
    few = stored(few.select("id", *PLACE), "neighbour-candidates")
    places = stored(points.select(*PLACE).distinct(), "neighbour-places")

    levels = F.explode(F.sequence(F.lit(1), F.lit(FINEST_LEVEL)))
    full = _in_cubes(few, levels).groupBy(*CUBE).agg(F.count("*").alias("held")).where(F.col("held") >= wanted)
    own = _in_cubes(places, levels).join(full, CUBE).groupBy(*PLACE).agg(F.max("level").alias("own"))
    asked = places.join(own, PLACE, "left")
    half_diagonal = F.coalesce(F.sqrt(F.lit(3.0)) * 2 / F.pow(F.lit(2.0), F.col("own")), F.lit(1.0))
    # In metres along the surface, and one more for the rounding.
    within = 2000 * EARTH_RADIUS_KM * F.asin(F.least(half_diagonal, F.lit(1.0))) + 1
    asked = _in_cubes(asked.withColumn("within", within), F.greatest(F.coalesce("own", F.lit(0)) - 1, F.lit(0))).drop("own")
    asked = asked.repartition(places.count() // PLACES_PER_TASK + 1, *PLACE)
    for axis in CUBE[1:]:
        asked = asked.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))

    here, there = F.struct(*PLACE), F.struct(*[F.col(f"to_{c}").alias(c) for c in PLACE])
    found = _in_cubes(few, F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))).withColumnsRenamed(
        {"id": "neighbour", **{c: f"to_{c}" for c in PLACE}}
    )
    metres = F.round(kilometres(here, there) * 1000).cast("long")
    pairs = asked.join(found, CUBE).withColumn("distance_m", metres).where("distance_m <= within").select(*PLACE, "neighbour", "distance_m")
    # Spark keeps only the first rows of each place before it moves them.
    by_distance = Window.partitionBy(*PLACE).orderBy("distance_m", "neighbour")
    best = pairs.withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= wanted)

    others = points.select("id", *PLACE).join(best, PLACE).where(F.col("neighbour") != F.col("id"))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("n"))).where(F.col("rank") <= k)
    return ranked.select("id", "rank", "neighbour", "distance_m")
