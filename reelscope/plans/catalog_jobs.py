"""Catalog jobs: ``(spark, data_dir)`` -> DataFrame.

``data_dir`` holds the raw inputs as ``<table>.parquet``.  Query jobs build the
typed tables in the same plan (scan -> validate -> first row per key -> parse)
and run the query on them; load jobs write typed tables under the session's
work folder (see ``reelscope.session``) and return what they stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import reports as R
from reelscope.plans import catalog as Q
from reelscope.plans import loading as L
from reelscope.session import fresh_dir
from reelscope.sources.raw import table_path
from reelscope.sources.tables import read_table


class Catalog:
    """Typed catalog tables of one data folder, each planned on first use only."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def _typed(self, name: str) -> DataFrame:
        return L.typed_from_raw(self._spark, table_path(self._data_dir, name), name)

    @cached_property
    def movies(self) -> DataFrame:
        return self._typed("movies_metadata")

    @cached_property
    def credits(self) -> DataFrame:
        return self._typed("credits")

    @cached_property
    def keywords(self) -> DataFrame:
        return self._typed("keywords")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._typed("ratings")


class StoredCatalog(Catalog):
    """Typed tables already written by a load (``load_directory``), read as they are.

    Use this when the catalog is loaded once and queried many times: queries
    then scan typed Parquet (nested columns are real structs, so only the
    fields a query reads are decoded) instead of re-parsing the raw text.
    """

    def _typed(self, name: str) -> DataFrame:
        return read_table(self._spark, f"{self._data_dir.rstrip('/')}/{name}")


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Typed tables derived from the raw inputs of ``data_dir``."""
    return Catalog(spark, data_dir)


def stored_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    """Typed tables stored under ``tables_dir`` by an earlier load."""
    return StoredCatalog(spark, tables_dir)


# ---------------------------------------------------------------- loads

def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw movie rows into a typed movie table keyed by id; rejects go to quarantine."""
    out = fresh_dir(spark, "ingest")
    L.load_table(spark, table_path(data_dir, "movies_metadata"), "movies_metadata", out)
    return read_table(spark, f"{out}/movies_metadata")


def ingest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw credit rows into a typed table of cast and crew lists per movie id."""
    out = fresh_dir(spark, "ingest")
    L.load_table(spark, table_path(data_dir, "credits"), "credits", out)
    return read_table(spark, f"{out}/credits")


def ingest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw keyword rows into a typed table of keyword lists per movie id."""
    out = fresh_dir(spark, "ingest")
    L.load_table(spark, table_path(data_dir, "keywords"), "keywords", out)
    return read_table(spark, f"{out}/keywords")


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw link rows into a typed table mapping rating-site ids to catalog ids."""
    out = fresh_dir(spark, "ingest")
    L.load_table(spark, table_path(data_dir, "links"), "links", out)
    return read_table(spark, f"{out}/links")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every rating row (repeats kept) to a ratings table created if absent."""
    out = fresh_dir(spark, "ingest")
    L.load_table(spark, table_path(data_dir, "ratings"), "ratings", out)
    return spark.read.parquet(f"{out}/ratings")


def ingest_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five catalog inputs; one status row per table."""
    return L.load_directory(spark, data_dir, fresh_dir(spark, "catalog"))


def movie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movie rows the typed table refuses, with the first failing check."""
    return L.rejects_from_raw(spark, table_path(data_dir, "movies_metadata"), "movies_metadata").select(
        "raw_id", "reason")


# ---------------------------------------------------------------- queries

def movies_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` movies with the smallest id, main columns only."""
    return Q.movies_preview(catalog(spark, data_dir).movies)


def recent_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies released strictly after ``after``, most popular first (unknown popularity first)."""
    return Q.recent_by_popularity(catalog(spark, data_dir).movies)


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: movie count, mean critic rating, smallest budget, largest revenue."""
    return Q.yearly_stats(catalog(spark, data_dir).movies)


def top_user_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least ``min_ratings`` user ratings, best mean first."""
    c = catalog(spark, data_dir)
    return Q.top_user_rated(c.movies, c.ratings)


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` highest-revenue movies with known budget and revenue, with profit."""
    return Q.top_grossing(catalog(spark, data_dir).movies)


def top_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest revenue/budget ratios among budgets above ``min_budget``."""
    return Q.top_roi(catalog(spark, data_dir).movies)


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean critic rating per genre over well-voted movies, for common genres."""
    return Q.genre_ratings(catalog(spark, data_dir).movies)


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` users with most rating rows, with their mean, lowest and highest rating."""
    return Q.most_active_users(catalog(spark, data_dir).ratings)


def monthly_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and mean critic rating per calendar month, over all years."""
    return Q.monthly_releases(catalog(spark, data_dir).movies)


def company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top production companies by total revenue over companies with enough earning movies."""
    return Q.company_revenue(catalog(spark, data_dir).movies)


def runtime_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie count and runtime statistics per release decade."""
    return Q.runtime_by_decade(catalog(spark, data_dir).movies)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each star value is given, as a count and a share of all rating rows."""
    return Q.rating_distribution(catalog(spark, data_dir).ratings)


def rating_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-voted movies whose critic score differs most from their mean user rating."""
    c = catalog(spark, data_dir)
    return Q.rating_discrepancy(c.movies, c.ratings)


def language_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top original languages by total revenue, with counts and mean rating and revenue."""
    return Q.language_success(catalog(spark, data_dir).movies)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent keywords over keyword lists of catalog movies."""
    c = catalog(spark, data_dir)
    return Q.top_keywords(c.movies, c.keywords)


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie series with ``min_movies`` or more movies: count, mean rating, total revenue."""
    return Q.collection_stats(catalog(spark, data_dir).movies)


def high_budget_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre mix of high-budget movies with credits: the ``k`` most common genres."""
    c = catalog(spark, data_dir)
    return Q.high_budget_genres(c.movies, c.credits)


def company_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top production companies by mean critic rating over companies with enough rated movies."""
    c = catalog(spark, data_dir)
    return Q.company_ratings(c.movies, c.credits)


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors appearing most often in highly rated movies, weighted by each movie's genres."""
    c = catalog(spark, data_dir)
    return Q.top_actors(c.movies, c.credits)


def budget_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean budget, revenue and critic rating of movies with known money figures."""
    c = catalog(spark, data_dir)
    return Q.budget_revenue_trend(c.movies, c.credits)


def runtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtimes of well-voted movies in major genres, one row per movie and genre element."""
    c = catalog(spark, data_dir)
    return Q.runtime_by_genre(c.movies, c.credits)


def budget_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable, well-voted movies with large casts: top ``k`` movie-genre rows by revenue."""
    c = catalog(spark, data_dir)
    return Q.budget_vs_revenue(c.movies, c.credits)


def genre_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and distinct genre: hits of the chosen genres with money, votes and cast size."""
    c = catalog(spark, data_dir)
    return Q.genre_timeline(c.movies, c.credits)


# ---------------------------------------------------------------- report data

def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each high-budget genre's share of the pie chart total, to one decimal."""
    c = catalog(spark, data_dir)
    return R.share_of_total(Q.high_budget_genres(c.movies, c.credits), "genre_name", "movie_count")


def grouped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin runtime histogram per genre, each over that genre's own range."""
    c = catalog(spark, data_dir)
    return R.grouped_histogram(Q.runtime_by_genre(c.movies, c.credits), "genre_name", "runtime")


def column_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yearly-statistics cell's place on its column's min-median-max colour scale."""
    stats = Q.yearly_stats(catalog(spark, data_dir).movies)
    return R.column_scale(stats, "release_year", ["movie_count", "avg_rating", "min_budget", "max_revenue"])


def column_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly-statistics cells equal to their column's minimum or maximum, ties included."""
    stats = Q.yearly_stats(catalog(spark, data_dir).movies)
    return R.column_extremes(stats, "release_year", ["movie_count", "avg_rating", "min_budget", "max_revenue"])


def break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the budget-versus-revenue points, the break-even line's extent and each point's side."""
    c = catalog(spark, data_dir)
    return R.break_even(Q.budget_vs_revenue(c.movies, c.credits))


def timeline_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre timeline split into one frame per year and genre, with its movies' titles."""
    c = catalog(spark, data_dir)
    return R.timeline_frames(Q.genre_timeline(c.movies, c.credits))


REPORT_DATASETS = [
    ("HighBudgetGenres", Q.high_budget_genres),
    ("CompanyRatings", Q.company_ratings),
    ("TopActorsHighRated", Q.top_actors),
    ("BudgetRevenueTrends", Q.budget_revenue_trend),
    ("RuntimeDistribution", Q.runtime_by_genre),
    ("BudgetVsRevenue", Q.budget_vs_revenue),
]


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six chart datasets of the catalog report and return their manifest.

    The typed movie and credits tables are written once and every dataset
    reads them, so the raw text is parsed once for the whole report.
    """
    out = fresh_dir(spark, "catalog_report")
    for table in ("movies_metadata", "credits"):
        L.load_table(spark, table_path(data_dir, table), table, f"{out}/tables")
    movies = read_table(spark, f"{out}/tables/movies_metadata")
    credits = read_table(spark, f"{out}/tables/credits")
    datasets = {name: build(movies, credits) for name, build in REPORT_DATASETS}
    return R.export_report(spark, datasets, f"{out}/datasets")
