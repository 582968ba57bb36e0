"""For each hospital, the nearest other one with emergency services, by great-circle distance.

Hospitals at the same coordinates share one place. Places are points on the unit sphere, cut into cubes. A place
is compared with those in its own cube and the 26 around it; what lies within one side is surely among them. The
search begins with small cubes, and only places that found nothing near enough go on to larger ones, so crowded
regions are settled among few neighbours. The last cubes hold the whole sphere, so however far away the nearest
one is, it is found.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EARTH_KM = 6371.0
#: Sides of the cubes as parts of the earth's radius: 0.4, 3, 25, 200 and 1,600 km, then the whole sphere.
SIDES = (2**-14, 2**-11, 2**-8, 2**-5, 2**-2, 2.0)
PLACE, CUBE = ["lat", "lon"], ["cube_x", "cube_y", "cube_z"]


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    north, east = (F.pow(F.sin(F.radians(a - b) / 2), 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    part = north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _located(hospitals: DataFrame) -> DataFrame:
    """Hospitals with valid coordinates; each point of the sphere has one pair of them."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    one_lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    rows = hospitals.where(lat.between(-90, 90) & lon.between(-180, 180))
    return rows.select("facility_id", lat.alias("lat"), one_lon.alias("lon"), (F.col("emergency_services") == "Y").alias("open"))


def _in_cubes(places: DataFrame, side: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    point = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return places.select("*", *(F.floor((c + 1) / side).alias(name) for c, name in zip(point, CUBE)))


def _nearest_places(waiting: DataFrame, open_places: DataFrame) -> DataFrame:
    """(lat, lon, best): distance and hospital of the nearest other place with emergency services."""
    found = []
    for side in SIDES:
        probes = _in_cubes(waiting, side)
        for name in CUBE:
            probes = probes.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
        others = _in_cubes(open_places, side).withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
        km = distance_km(*map(F.col, ["lat", "lon", "other_lat", "other_lon"]))
        elsewhere = (F.col("lat") != F.col("other_lat")) | (F.col("lon") != F.col("other_lon"))
        best = F.min(F.when(elsewhere, F.struct(km.alias("km"), F.col("first_id").alias("id"))))
        near = probes.join(others, CUBE, "left").groupBy(*PLACE).agg(best.alias("best")).checkpoint()
        if side == SIDES[-1]:
            return reduce(DataFrame.union, found, near)
        # A chord of one side spans this distance; a little less allows for rounding.
        sure = F.coalesce(F.col("best.km") <= 2 * EARTH_KM * math.asin(side / 2) * (1 - 1e-9), F.lit(False))
        found.append(near.where(sure))
        waiting = near.where(~sure).select(*PLACE)


def nearest_emergency(hospitals: DataFrame) -> DataFrame:
    """(facility_id, nearest_id, distance_km) of every hospital with valid coordinates.

    Of equally near hospitals the smallest id counts. Both are null if no other hospital has emergency services.
    """
    rows = _located(hospitals)
    rank = F.row_number().over(Window.partitionBy(*PLACE).orderBy("facility_id"))
    first_two = rows.where("open").withColumn("rank", rank).where("rank <= 2").groupBy(*PLACE).agg(
        F.min("facility_id").alias("first_id"), F.max(F.when(F.col("rank") == 2, F.col("facility_id"))).alias("second_id")
    )
    places = rows.select(*PLACE).distinct().join(first_two, PLACE, "left").checkpoint()
    # With two at one place, each hospital there has another beside it.
    waiting = places.where("second_id is null").select(*PLACE)
    far = _nearest_places(waiting, places.where("first_id is not null").select(*PLACE, "first_id"))
    beside = F.when(F.col("first_id") != F.col("facility_id"), F.col("first_id")).otherwise(F.col("second_id"))
    return rows.join(places, PLACE).join(far, PLACE, "left").select(
        "facility_id",
        F.coalesce(beside, "best.id").alias("nearest_id"),
        F.when(beside.isNotNull(), 0.0).otherwise(F.col("best.km")).alias("distance_km"),
    )
