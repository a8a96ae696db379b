"""Where and when species were found: isolated records, sampling campaigns and changes between visits."""

from __future__ import annotations

from functools import reduce
from math import sin, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelist.functions import utc_day
from tidelist.operators.common import broadcast_if_small
from tidelist.plans.tables_io import materialize

EARTH_KM = 6371.0
DAY_SECONDS = 86_400


# ---- isolated records -----------------------------------------------------------------


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance of two places on a sphere, by the haversine formula."""
    up, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cell(km: float) -> list[Column]:
    """The cube of space that a place lies in; two places in one cube are closer than ``km``.

    Cubes have no seam at the date line and no narrow ends at the poles.
    """
    side = 2 * EARTH_KM * sin(km / (2 * EARTH_KM)) / sqrt(3) * 0.999
    lon, lat = F.radians("decimalLongitude"), F.radians("decimalLatitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(EARTH_KM * value / side).alias(name) for name, value in axes.items()]


def isolated_records(species_rows: DataFrame, km: float = 1000.0) -> DataFrame:
    """Places where a species was found more than ``km`` away from all its other records.

    A record is a distinct site, taxon and pair of valid coordinates. Records that share a cube of space are not isolated, so
    only those alone in their cube are compared, with the cubes around them. Few of them are left then, because isolated
    records of one species keep their distance from each other; these look for the nearest one anywhere.
    """
    spark, keys = species_rows.sparkSession, ["site", "AphiaID", "decimalLongitude", "decimalLatitude"]
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & F.col("decimalLongitude").between(-180, 180) & F.col("decimalLatitude").between(-90, 90)
    found = species_rows.where(known).groupBy(*keys).agg(F.count_distinct("materialSampleID").alias("samples"))
    records = materialize(spark, found.select("*", *_cell(km)).withColumn("record", F.monotonically_increasing_id()), "species-records")

    others = records.select("AphiaID", F.col("record").alias("_record"), F.col("decimalLongitude").alias("_lon"), F.col("decimalLatitude").alias("_lat"), "x", "y", "z")
    apart = great_circle_km(F.col("decimalLongitude"), F.col("decimalLatitude"), F.col("_lon"), F.col("_lat"))
    alone = records.join(records.groupBy("AphiaID", "x", "y", "z").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n"), ["AphiaID", "x", "y", "z"], "left_semi")
    around = alone
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    company = around.join(others, ["AphiaID", "x", "y", "z"]).where((F.col("record") != F.col("_record")) & (apart <= km)).select("record").distinct()
    isolated = materialize(spark, alone.join(company, "record", "left_anti").select("record", "samples", *keys), "isolated-records")
    nearest = broadcast_if_small(isolated).join(others.drop("x", "y", "z"), "AphiaID").where(F.col("record") != F.col("_record"))
    out = nearest.groupBy("record", "samples", *keys).agg(F.min(apart).alias("nearest_km"))
    return out.where(F.col("nearest_km") > km).select(*keys, "nearest_km", "samples")


# ---- campaigns ------------------------------------------------------------------------------


def sampling_campaigns(detections: DataFrame, species_rows: DataFrame, gap_days: int = 14) -> DataFrame:
    """Campaigns of each site, split where more than ``gap_days`` days passed without a sample, and the species each added.

    Rows are first reduced to the first and last time of each site and day. Within a day there is no gap, so these
    few rows decide the campaigns, and no task sorts all rows of a site.
    """
    dated = detections.where(F.col("eventDate").isNotNull()).withColumn("day", utc_day("eventDate"))
    days = dated.groupBy("site", "day").agg(F.min("eventDate").alias("first"), F.max("eventDate").alias("last"))
    in_time = Window.partitionBy("site").orderBy("day")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    starts = days.withColumn("_new", F.coalesce((pause > gap_days * DAY_SECONDS * 1_000_000).cast("int"), F.lit(1)))
    numbered = materialize(detections.sparkSession, starts.withColumn("campaign", F.sum("_new").over(in_time).cast("int")).drop("_new"), "campaign-days")

    extent = numbered.groupBy("site", "campaign").agg(F.min("first").alias("started"), F.max("last").alias("ended"))
    campaign_of = broadcast_if_small(numbered.select("site", "day", "campaign"))
    samples = dated.join(campaign_of, ["site", "day"]).groupBy("site", "campaign").agg(F.count_distinct("materialSampleID").alias("samples"))
    found = species_rows.where(F.col("eventDate").isNotNull() & F.col("AphiaID").isNotNull()).withColumn("day", utc_day("eventDate"))
    held = found.join(campaign_of, ["site", "day"]).select("site", "campaign", "AphiaID").distinct()
    earliest = F.min("campaign").over(Window.partitionBy("site", "AphiaID"))
    species = held.withColumn("_first", earliest).groupBy("site", "campaign").agg(F.count(F.lit(1)).alias("species"), F.count_if(F.col("_first") == F.col("campaign")).alias("new_species"))
    out = extent.join(samples, ["site", "campaign"]).join(species, ["site", "campaign"], "left")
    return out.select("site", "campaign", "started", "ended", "samples", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("species", "new_species")])


# ---- visits -----------------------------------------------------------------------------------


def species_turnover(detections: DataFrame, species_rows: DataFrame) -> DataFrame:
    """Species that each visit to a sampling place found, gained and lost against the latest earlier visit.

    A visit is a site, location and UTC day with detections. A species was kept if the last day it was seen at the place is
    that of the previous visit.
    """
    place = ["site", "locationID"]
    at_place = F.col("locationID").isNotNull() & F.col("eventDate").isNotNull()
    visits = detections.where(at_place).select(*place, utc_day("eventDate").alias("day")).distinct()
    in_time = Window.partitionBy(*place).orderBy("day")
    seen = species_rows.where(at_place & F.col("AphiaID").isNotNull()).select(*place, utc_day("eventDate").alias("day"), "AphiaID").distinct()
    last_seen = F.lag("day").over(Window.partitionBy(*place, "AphiaID").orderBy("day"))
    before = visits.withColumn("previous_day", F.lag("day").over(in_time))
    counts = seen.withColumn("_last", last_seen).join(before, [*place, "day"]).groupBy(*place, "day").agg(
        F.count(F.lit(1)).alias("species"), F.count_if(F.col("_last") == F.col("previous_day")).alias("kept")
    )
    full = before.join(counts, [*place, "day"], "left").withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("species", "kept")})
    again = F.col("previous_day").isNotNull()
    return full.select(
        *place, "day", "previous_day", "species",
        F.when(again, F.col("species") - F.col("kept")).alias("gained"),
        F.when(again, F.lag("species").over(in_time) - F.col("kept")).alias("lost"),
    )
