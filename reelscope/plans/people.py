"""Pages of the people in the catalog: what they worked on, when, and with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.sets import same_sets, two_smallest
from reelscope.plans.loading import typed_from_raw
from reelscope.session import fresh_dir
from reelscope.sources.raw import table_path
from reelscope.sources.tables import write_table


def appearances(credits: DataFrame) -> DataFrame:
    """One row per cast or crew element with a person: ``(movie, person, name, job, acting)``.

    Cast and crew become one array first, so the credits are read and parsed once.
    """
    def entries(role: str, job, acting: bool) -> Column:
        return F.coalesce(F.transform(role, lambda e: F.struct(
            e["id"].alias("person"), e["name"].alias("name"), job(e).alias("job"), F.lit(acting).alias("acting"))), F.array())

    both = F.concat(entries("cast", lambda e: F.lit(None).cast("string"), True), entries("crew", lambda e: e["job"], False))
    return credits.select(F.col("id").alias("movie"), F.explode_outer(both).alias("_e")).select("movie", "_e.*").filter(
        "person IS NOT NULL")


def closest_colleagues(members: DataFrame) -> DataFrame:
    """``(person, colleague_id, shared_movies)``: with whom each person shares most movies, ties by smaller id.

    ``members`` holds distinct ``(person, movie)`` rows; people who are always alone have no row.
    Most people of a movie never meet again, and many others have exactly the same movies.  So pairs
    are counted only between people with two or more movies, one of each such set; a colleague shared
    for a single movie is the smallest id beside the person's own.
    """
    alike = same_sets(members, "person", ["movie"])
    several = alike.filter((F.col("size") > 1) & (F.col("person") == F.col("like"))).select("person")
    met = members.join(several, "person", "left_semi").select("person", "movie")
    pairs = met.join(met.withColumnRenamed("person", "other"), "movie").filter("person < other").groupBy(
        "person", "other").agg(F.count(F.lit(1)).alias("shared")).filter("shared > 1")
    each = F.explode(F.array(F.struct(F.col("person").alias("like"), F.col("other")),
                             F.struct(F.col("other").alias("like"), F.col("person").alias("other"))))
    best = pairs.select(each.alias("_p"), "shared").groupBy("_p.like").agg(
        F.min(F.struct((-F.col("shared")).alias("shared"), F.col("_p.other").alias("other"))).alias("_best"))

    beside = F.when(F.col("person") == F.col("lowest"), F.col("second")).otherwise(F.col("lowest"))
    once = members.join(two_smallest(members, "movie", "person"), "movie").groupBy("person").agg(F.min(beside).alias("_once"))
    twins = two_smallest(alike, "like", "person")

    def candidate(shared: Column, other: Column) -> Column:
        return F.when(other.isNotNull(), F.struct((-shared).cast("bigint").alias("shared"), other.alias("other")))

    found = alike.join(once, "person").join(twins, "like").join(best, "like", "left").select("person", F.least(
        candidate(F.col("size"), beside), candidate(F.lit(1), F.col("_once")), F.col("_best")).alias("_c"))
    return found.filter("_c IS NOT NULL").select(
        "person", F.col("_c.other").alias("colleague_id"), (-F.col("_c.shared")).alias("shared_movies"))


def person_pages_of(movies: DataFrame, credits: DataFrame, work: str) -> DataFrame:
    """One row per person of the typed tables; ``work`` is a new folder for the job's own tables."""
    films = write_table(movies.select(F.col("id").alias("movie"), "title", "vote_count", F.year("release_date").alias("year")),
                        f"{work}/films")
    listed = write_table(appearances(credits).join(films, "movie", "left_semi"), f"{work}/appearances")
    members = write_table(listed.groupBy("person", "movie").agg(
        F.max("acting").alias("acted"), F.min("acting").alias("only_acted")), f"{work}/members")

    names = listed.filter("name IS NOT NULL").groupBy("person", "name").agg((-F.count(F.lit(1))).alias("n")).groupBy(
        "person").agg(F.min(F.struct("n", "name"))["name"].alias("name"))
    jobs = listed.groupBy("person").agg(F.sort_array(F.collect_set("job")).alias("jobs"))
    known = F.min(F.struct(F.col("vote_count").isNull(), -F.col("vote_count").cast("bigint"), F.col("movie").alias("movie")))
    careers = members.join(films.drop("title"), "movie").groupBy("person").agg(
        F.count_if("acted").alias("acted_in"), F.count_if(~F.col("only_acted")).alias("worked_on"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), known["movie"].alias("movie"))
    pages = careers.join(films.select("movie", F.col("title").alias("known_for")), "movie").join(jobs, "person").join(
        names, "person", "left").join(closest_colleagues(members), "person", "left")
    return pages.select(
        F.col("person").alias("person_id"), "name", "acted_in", "worked_on", "jobs", "first_year", "last_year", "known_for",
        "colleague_id", F.coalesce("shared_movies", F.lit(0).cast("bigint")).alias("shared_movies"))


def person_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page data of everyone in cast or crew: movies, jobs, active years, best-known movie, closest colleague."""
    movies, credits = (typed_from_raw(spark, table_path(data_dir, t), t) for t in ("movies_metadata", "credits"))
    return person_pages_of(movies, credits, fresh_dir(spark, "person_pages"))
