"""Relations of the catalog: genres, categories, venue links and what they reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.hierarchy import ancestors
from encore.plans.catalog import published
from encore.sources.tables import read_table


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many artists, sets and savers each category reaches through all its subcategories."""
    categories = read_table(spark, tables_dir, "taxonomy").where("kind = 'category'")
    covered = ancestors(categories).select(F.col("above").alias("category_id"), F.col("id").alias("other_id"))
    links = read_table(spark, tables_dir, "catalog_links")

    def reached(kind: str, table: str) -> DataFrame:
        """Each published row that a category reaches, once per category."""
        live = published(read_table(spark, tables_dir, table)).select(F.col("id").alias("owner_id"))
        own = links.where(F.col("kind") == kind).select("owner_id", "other_id").distinct()
        return own.join(live, "owner_id", "left_semi").join(covered, "other_id").select("category_id", "owner_id").distinct()

    artists = reached("artist_category", "artists").groupBy("category_id").agg(F.count(F.lit(1)).alias("artists"))
    of_category = reached("schedule_category", "schedules")
    sets = of_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("sets"))
    saves = read_table(spark, tables_dir, "user_schedules").select(F.col("schedule_id").alias("owner_id"), "user_id")
    savers = of_category.join(saves, "owner_id").groupBy("category_id").agg(F.count_distinct("user_id").alias("savers"))
    out = covered.groupBy("category_id").agg(F.count(F.lit(1)).alias("covered"))
    for counts in (artists, sets, savers):
        out = out.join(counts, "category_id", "left")
    return out.fillna(0, subset=["artists", "sets", "savers"])


NODE = "array<struct<id:string,name:string,parent_id:string,child_ids:array<string>>>"
RELATION = "array<struct<relation_type:string,other_id:string>>"
IDS = "array<string>"


def taxonomy_nodes(taxonomy: DataFrame) -> DataFrame:
    """kind, id, position, name, parent_id (null without a row) and the sorted child_ids."""
    parents = taxonomy.select("kind", F.col("id").alias("parent_id"))
    known = taxonomy.select("kind", "id", "parent_id").join(parents, ["kind", "parent_id"])
    children = known.groupBy("kind", F.col("parent_id").alias("id")).agg(
        F.array_sort(F.collect_set("id")).alias("child_ids")
    )
    nodes = taxonomy.select("kind", "id", "position", "name")
    return nodes.join(known, ["kind", "id"], "left").join(children, ["kind", "id"], "left").withColumn(
        "child_ids", F.coalesce("child_ids", F.array().cast(IDS))
    )


def relation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres, categories, relations and direct neighbours of every artist and venue, as ordered lists.

    The links are read once. Each becomes one entry for either end that lists it, and is
    joined once with everything that it may name; an entry that finds no row is left out.
    """
    artists, venues = (read_table(spark, tables_dir, t).select("id") for t in ("artists", "venues"))
    nodes = taxonomy_nodes(read_table(spark, tables_dir, "taxonomy"))
    named = nodes.select(
        F.col("kind").alias("target"), F.col("id").alias("other_id"),
        F.struct(F.col("position").isNull().alias("last"), "position", "id", "name", "parent_id", "child_ids").alias("node"),
    )
    for target, rows in (("artist", artists), ("venue", venues)):
        named = named.unionByName(
            rows.select(F.lit(target).alias("target"), F.col("id").alias("other_id")), allowMissingColumns=True
        )

    def entry(entity: str, listed: str, target: str, owner: str, other: str):
        return F.struct(
            F.lit(entity).alias("entity"), F.lit(listed).alias("listed"), F.lit(target).alias("target"),
            F.col(owner).alias("id"), F.col(other).alias("other_id"), "relation_type",
        )

    kind = F.col("kind")
    entries = (
        F.when(kind == "artist_genre", F.array(entry("artist", "genres", "genre", "owner_id", "other_id")))
        .when(kind == "artist_category", F.array(entry("artist", "categories", "category", "owner_id", "other_id")))
        .when(kind == "venue_artist", F.array(
            entry("venue", "relations", "artist", "owner_id", "other_id"),
            entry("artist", "relations", "venue", "other_id", "owner_id"),
        ))
        .when(kind == "venue_child", F.array(
            entry("venue", "child_ids", "venue", "owner_id", "other_id"),
            entry("venue", "parent_ids", "venue", "other_id", "owner_id"),
        ))
    )
    links = read_table(spark, tables_dir, "catalog_links").select(F.explode(entries).alias("e")).select("e.*")
    found = links.join(named.dropDuplicates(["target", "other_id"]), ["target", "other_id"])

    def listed(name: str, value) -> F.Column:
        return F.array_sort(F.collect_set(F.when(F.col("listed") == name, value)))

    lists = found.groupBy("entity", "id").agg(
        listed("genres", F.col("node")).alias("genres"),
        listed("categories", F.col("node")).alias("categories"),
        listed("relations", F.struct("relation_type", "other_id")).alias("relations"),
        listed("parent_ids", F.col("other_id")).alias("parent_ids"),
        listed("child_ids", F.col("other_id")).alias("child_ids"),
    )
    entities = artists.select(F.lit("artist").alias("entity"), "id").unionByName(
        venues.select(F.lit("venue").alias("entity"), "id")
    )

    def or_empty(name: str, type_: str):
        return F.coalesce(F.col(name).cast(type_), F.array().cast(type_)).alias(name)

    def node_list(name: str):
        shown = F.transform(name, lambda n: F.struct(n["id"], n["name"], n["parent_id"], n["child_ids"]))
        return F.coalesce(shown.cast(NODE), F.array().cast(NODE)).alias(name)

    return entities.join(lists, ["entity", "id"], "left").select(
        "entity", "id", node_list("genres"), node_list("categories"), or_empty("relations", RELATION),
        or_empty("parent_ids", IDS), or_empty("child_ids", IDS),
    )
