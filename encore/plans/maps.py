"""Venue geometry for the festival map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.jsonfmt import to_json_text
from encore.functions.text import trim_ws
from encore.plans.catalog import published
from encore.sources.tables import read_table

POINTS = "array<struct<point_order:int,latitude:double,longitude:double>>"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _in_order(points: DataFrame) -> DataFrame:
    """Each venue's points by point_order, null last, then by the point's own id."""
    entry = F.struct(
        F.col("point_order").isNull().alias("last"), "point_order", F.col("other_id").alias("point"), "latitude", "longitude"
    )
    return points.where("kind = 'venue_point'").groupBy(F.col("owner_id").alias("venue_id")).agg(
        F.array_sort(F.collect_list(entry)).alias("points")
    )


def venue_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored outline points of every venue, in order and unchanged."""
    venues = read_table(spark, tables_dir, "venues").select(F.col("id").alias("venue_id"))
    points = _in_order(read_table(spark, tables_dir, "catalog_links")).withColumn(
        "points", F.transform("points", lambda p: F.struct(p["point_order"], p["latitude"], p["longitude"])).cast(POINTS)
    )
    return venues.join(points, "venue_id", "left").withColumn("points", F.coalesce("points", F.array().cast(POINTS)))


def on_earth(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def venue_map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published venues as GeoJSON features.

    The outline becomes a closed ring if it has three different places; otherwise the
    stored coordinates give a point, or the geometry is null.
    """
    venues = published(read_table(spark, tables_dir, "venues"))
    korean = read_table(spark, tables_dir, "venue_translations").where("locale = 'ko'").groupBy("venue_id").agg(
        F.max_by(F.struct("name"), "id").alias("ko")
    )
    points = read_table(spark, tables_dir, "catalog_links").where(on_earth(F.col("latitude"), F.col("longitude")))
    place = F.transform("points", lambda p: F.array(p["longitude"], p["latitude"]))
    outlines = _in_order(points).select("venue_id", place.alias("ring")).where(F.size(F.array_distinct("ring")) >= 3)
    first, last = F.element_at("ring", 1), F.element_at("ring", -1)
    closed = F.when(first == last, F.col("ring")).otherwise(F.concat("ring", F.array(first)))

    def decimal(name: str) -> Column:
        text = trim_ws(name)
        return F.when(text.rlike(_DECIMAL), text.try_cast("double"))

    latitude, longitude = decimal("latitude"), decimal("longitude")

    def feature(kind: str | None, coordinates: Column | None) -> Column:
        geometry = F.lit(None).cast("string") if kind is None else F.struct(
            F.lit(kind).alias("type"), coordinates.alias("coordinates")
        )
        return to_json_text(F.struct(
            F.lit("Feature").alias("type"), F.col("id"), geometry.alias("geometry"),
            F.struct("slug", F.col("name").alias("nameEn"), F.coalesce("ko.name", "name").alias("nameKo")).alias("properties"),
        ))

    geometry_type = F.when(F.col("ring").isNotNull(), "Polygon").when(on_earth(latitude, longitude), "Point")
    rows = venues.join(outlines, F.col("id") == outlines["venue_id"], "left")
    rows = rows.join(korean, F.col("id") == korean["venue_id"], "left").withColumn("geometry_type", geometry_type)
    text = (
        F.when(F.col("geometry_type") == "Polygon", feature("Polygon", F.array(closed)))
        .when(F.col("geometry_type") == "Point", feature("Point", F.array(longitude, latitude)))
        .otherwise(feature(None, None))
    )
    return rows.select(F.col("id").alias("venue_id"), "geometry_type", text.alias("feature"))
