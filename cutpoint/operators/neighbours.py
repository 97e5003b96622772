"""Each entity's nearest others on the globe, without comparing all pairs.

Places are points on the unit sphere, cut into cubes.  A place searches the 27
cubes around it; all that lies nearer than a cube's side is among them, so once
enough entities are found within that distance, they are the nearest.  Places
that found too few search again among cubes four times as wide.  Such places
have few others around them, so few of them share a cube, however many places a
wide cube holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.sources.shared import materialize

# Sides of the cubes in earth radii, from 6 m up; the last reaches around the globe.
SIDES = tuple(4.0**e for e in range(-10, 2))
# The first search takes the widest cubes of which none holds more places than this.
PLACES_PER_CUBE = 64
AXES = ("x", "y", "z")


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(c) / side).alias(f"c{c}") for c in AXES]


def _first_side(places: DataFrame) -> int:
    """Position in ``SIDES`` of the widest cubes that hold few places each."""
    cubes = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), *_cube(side)) for i, side in enumerate(SIDES)]))
    fullest = places.select(cubes.alias("c")).groupBy("c").count().groupBy("c.i").agg(F.max("count").alias("n"))
    return fullest.where(F.col("n") <= PLACES_PER_CUBE).agg(F.max("i")).first()[0] or 0


def _half_chord_squared() -> Column:
    """Grows with the great-circle distance between (lat, lon) and (lat2, lon2); exact for close points too."""
    north, east = F.sin(F.radians(F.col("lat2") - F.col("lat")) / 2), F.sin(F.radians(F.col("lon2") - F.col("lon")) / 2)
    return north * north + F.cos(F.radians("lat")) * F.cos(F.radians("lat2")) * east * east


def _nearest_of_places(places: DataFrame, wanted: int) -> DataFrame:
    """For every place (lat, lon) the ids of the ``wanted`` nearest entities, by distance and id, as ``near``."""
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    targets = places.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *AXES, "ids")
    order = Window.partitionBy("lat", "lon").orderBy("d", "id")
    waiting, done = places.select("lat", "lon", *AXES), []
    for side in SIDES[_first_side(places) :]:
        around = waiting.select("lat", "lon", *AXES, *_cube(side))
        for c in AXES:
            around = around.withColumn("step", F.explode(steps)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("step"))
        pairs = around.drop("step").join(targets.select("lat2", "lon2", "ids", *_cube(side)), [f"c{c}" for c in AXES])
        within = pairs.withColumn("d", _half_chord_squared()).where(F.col("d") < side * side / 4)
        ranked = within.select("lat", "lon", *AXES, "d", F.explode("ids").alias("id")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
        near = F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda e: e["id"])
        found = materialize(ranked.groupBy("lat", "lon", *AXES).agg(near.alias("near")))
        enough = (F.size("near") >= wanted) | F.lit(side == SIDES[-1])
        done.append(found.where(enough).select("lat", "lon", "near"))
        waiting = found.where(~enough).select("lat", "lon", *AXES)
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def with_neighbours(df: DataFrame, entity: str, lat: str, lon: str, carry: Sequence[str] = (), k: int = 5) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other entities, each with its id and its ``carry`` columns.

    ``df`` has one row per ``entity``; latitude and longitude are in degrees.
    Neighbours come by great-circle distance, then by id.  Entities at one point
    are neighbours at distance 0.  With fewer than ``k`` others all of them are
    neighbours.  An entity without a position has none and is nobody's neighbour.

    However many entities share a point, only the first ``k + 1`` of them can be
    anyone's neighbours, so only those take part in the search.
    """
    located = df.select(F.col(entity).alias("id"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"), *[F.col(c).alias(f"_{c}") for c in carry])
    located = located.where(~F.isnan("lat") & ~F.isnan("lon"))
    first = located.withColumn("rank", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))).where(F.col("rank") <= k + 1)
    phi, lam = F.radians("lat"), F.radians("lon")
    places = first.groupBy("lat", "lon").agg(F.collect_list("id").alias("ids"))
    places = materialize(places.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}))

    # What neighbours carry joins the lists of places, where an id occurs few times, not those of entities.
    listed = _nearest_of_places(places, k + 1).select("lat", "lon", F.posexplode("near").alias("rank", "id"))
    listed = listed.join(first.select("id", *[f"_{c}" for c in carry]), "id")
    neighbour = F.struct(F.col("id").alias(entity), *[F.col(f"_{c}").alias(c) for c in carry])
    lists = listed.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(F.array_sort(F.collect_list(F.struct("rank", neighbour.alias("n")))).alias("_near"))

    out = df.join(lists, (F.col(lat).cast("double") == F.col("_lat")) & (F.col(lon).cast("double") == F.col("_lon")), "left")
    others = F.filter(F.transform("_near", lambda e: e["n"]), lambda n: n[entity] != F.col(entity))
    return out.withColumn("neighbours", F.coalesce(F.slice(others, 1, k), F.array())).drop("_lat", "_lon", "_near")
