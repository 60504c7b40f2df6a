"""Movie ratings through the rating site's links, and how many the direct id match misses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numeric import round_half_away
from reelscope.plans.loading import typed_from_raw
from reelscope.session import fresh_dir
from reelscope.sources.raw import table_path

log = logging.getLogger(__name__)


def links_rollup(movies: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Per movie reached: ratings through the links with their mean, direct ones, and linked ones not direct.

    Ratings are counted per rated id first, so each join sees one row per id.
    """
    per_id = ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("valued"), F.sum("rating").alias("stars"))
    linked = per_id.join(links.select("movieid", F.col("tmdbid").alias("id")), "movieid").filter("id IS NOT NULL")
    zero = F.lit(0).cast("bigint")
    reached = linked.select("id", F.lit(True).alias("by_link"), (F.col("movieid") == F.col("id")).alias("direct"),
                            "n", "valued", "stars").unionByName(
        per_id.select(F.col("movieid").alias("id"), F.lit(False).alias("by_link"), F.lit(True).alias("direct"),
                      "n", "valued", "stars"))
    by_link = F.col("by_link")

    def total(condition, column: str):
        return F.sum(F.when(condition, F.col(column)).otherwise(zero))

    counted = reached.groupBy("id").agg(
        total(by_link, "n").alias("linked_ratings"),
        (F.sum(F.when(by_link, F.col("stars"))) / F.nullif(total(by_link, "valued"), zero)).alias("_mean"),
        total(~by_link, "n").alias("direct_ratings"),
        total(by_link & ~F.col("direct"), "n").alias("missed_ratings"))
    return movies.select("id", "title").join(counted, "id").select(
        "id", "title", "linked_ratings", round_half_away(F.col("_mean"), 2).alias("avg_user_rating"),
        "direct_ratings", "missed_ratings")


def catalog_links_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rollup of a data folder and log how many ratings the direct match misses in total."""
    movies, ratings = (typed_from_raw(spark, table_path(data_dir, t), t) for t in ("movies_metadata", "ratings"))
    links = typed_from_raw(spark, table_path(data_dir, "rating_links"), "links")
    out, seen = fresh_dir(spark, "catalog_links_rollup"), Observation()
    links_rollup(movies, ratings, links).observe(seen, F.sum("missed_ratings").alias("missed")).write.parquet(out)
    log.warning("%d ratings reach a movie only through the links", seen.get["missed"] or 0)
    return spark.read.parquet(out)
