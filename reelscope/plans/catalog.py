"""Catalog questions over the typed tables.

Every query is a pure function of typed DataFrames (``movies`` one row per id,
``credits`` and ``keywords`` one row per id, ``ratings`` every row).  Shapes
chosen for scale:

* ratings are aggregated per movie *before* joining movies (partial
  aggregation absorbs a movie holding a tenth of all ratings; the join then
  sees one row per movie);
* a join used only to require a credits row is a left-semi join;
* distinct cast names are counted with array functions inside each row, so
  the cast is never exploded and re-grouped;
* no filter tests a parsed column: Catalyst would copy the whole parser below
  the filter and parse twice.  Such tests happen while unnesting or aggregating;
* top-k ends in ``orderBy().limit()``, which Spark runs as a per-task top-k
  followed by one small merge, always with a unique tie-breaker.

Means are rounded half away from zero (see ``round_half_away``); sums of money
are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numeric import decade_label, month_name_padded, round_half_away, rounded_ratio, whole_ratio

MONEY = "decimal(38,0)"


def _money_sum(c: Column) -> Column:
    return F.sum(c.cast(MONEY)).cast(MONEY)


def _money_mean(c: Column) -> Column:
    return F.avg(c.cast(MONEY))


def _with_credits(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Movies that have a credits row (existence only)."""
    return movies.join(credits.select("id"), "id", "left_semi")


def _distinct_cast_names(cast: Column) -> Column:
    return F.size(F.array_distinct(F.filter(cast.getField("name"), lambda n: n.isNotNull())))


def movies_preview(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the smallest id, main columns only."""
    return movies.select("id", "title", "release_date", "vote_average", "vote_count").orderBy("id").limit(n)


def recent_by_popularity(movies: DataFrame, after: str = "2010-01-01") -> DataFrame:
    """Movies released strictly after ``after``, most popular first (unknown popularity first)."""
    return (
        movies.filter(F.col("release_date") > F.lit(after).cast("date"))
        .orderBy(F.col("popularity").desc_nulls_first(), F.col("id"))
        .select("title", "release_date", "popularity", "vote_average")
    )


def yearly_stats(movies: DataFrame) -> DataFrame:
    """Per release year: movie count, mean critic rating, smallest budget, largest revenue."""
    return (
        movies.filter(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            round_half_away(F.avg("vote_average"), 2).alias("avg_rating"),
            F.min("budget").alias("min_budget"),
            F.max("revenue").alias("max_revenue"),
        )
        .orderBy(F.col("release_year").desc())
    )


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """One row per rated movie id: count and mean of non-NULL ratings."""
    return ratings.groupBy("movieid").agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def top_user_rated(movies: DataFrame, ratings: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Movies with at least ``min_ratings`` user ratings, best mean first."""
    per_movie = ratings_per_movie(ratings).filter(F.col("n_ratings") >= min_ratings)
    joined = movies.select("id", "title", "release_date").join(
        per_movie, movies["id"] == per_movie["movieid"], "inner")
    return (
        joined.select(
            "id", "title", "release_date",
            round_half_away(F.col("mean_rating"), 2).alias("avg_user_rating"),
            F.col("n_ratings").alias("rating_count"),
        )
        .orderBy(F.col("avg_user_rating").desc(), F.col("id"))
    )


def top_grossing(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue movies with known budget and revenue, with profit."""
    return (
        movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
        .select("id", "title", "release_date", "budget", "revenue",
                (F.col("revenue") - F.col("budget")).alias("profit"))
        .orderBy(F.col("revenue").desc(), F.col("id"))
        .limit(k)
    )


def top_roi(movies: DataFrame, k: int = 15, min_budget: int = 1_000_000) -> DataFrame:
    """Highest revenue/budget ratios among budgets above ``min_budget``."""
    ratio = whole_ratio(F.col("revenue"), F.col("budget"))
    return (
        movies.filter((F.col("budget") > min_budget) & (F.col("revenue") > F.col("budget")))
        .orderBy(ratio.desc(), F.col("id"))
        .limit(k)
        .select("id", "title", "budget", "revenue",
                rounded_ratio(F.col("revenue"), F.col("budget"), 2, factor=100).alias("roi_percentage"))
    )


def _unnest(df: DataFrame, array: Column, *keep: str | Column) -> DataFrame:
    """One row per element of ``array``, as ``_e`` (NULL or empty arrays give none).

    A plain ``explode`` makes Catalyst test the array in a filter of its own,
    with a second copy of the parser; the outer form leaves the test to the
    element's position.
    """
    return df.select(*keep, F.posexplode_outer(array).alias("_pos", "_e")).filter("_pos IS NOT NULL").drop("_pos")


def _explode_names(movies: DataFrame, array_col: str, out: str, *keep: str) -> DataFrame:
    """One row per element of ``array_col``, with the element's name as ``out``."""
    return _unnest(movies, F.col(array_col), *keep).select(*keep, F.col("_e.name").alias(out))


def genre_ratings(movies: DataFrame, min_votes: int = 50, min_movies: int = 20) -> DataFrame:
    """Mean critic rating per genre over well-voted movies, for common genres."""
    rows = _explode_names(
        movies.filter(F.col("vote_count") >= min_votes),
        "genres", "genre_name", "id", "vote_average")
    return (
        rows.groupBy("genre_name")
        .agg(F.count(F.lit(1)).alias("movie_count"), round_half_away(F.avg("vote_average"), 2).alias("avg_rating"))
        .filter(F.col("movie_count") >= min_movies)
        .orderBy(F.col("avg_rating").desc(), F.col("genre_name"))
    )


def most_active_users(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most rating rows, with their mean, lowest and highest rating."""
    return (
        ratings.groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("ratings_given"),
            round_half_away(F.avg("rating"), 2).alias("avg_rating_given"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .orderBy(F.col("ratings_given").desc(), F.col("userid"))
        .limit(k)
    )


def monthly_releases(movies: DataFrame) -> DataFrame:
    """Releases and mean critic rating per calendar month, over all years."""
    return (
        movies.filter(F.col("release_date").isNotNull())
        .groupBy(F.month("release_date").alias("release_month"))
        .agg(F.count(F.lit(1)).alias("movies_released"), round_half_away(F.avg("vote_average"), 2).alias("avg_rating"))
        .select("release_month", month_name_padded(F.col("release_month")).alias("month_name"),
                "movies_released", "avg_rating")
        .orderBy("release_month")
    )


def company_revenue(movies: DataFrame, k: int = 15, min_movies: int = 5) -> DataFrame:
    """Top production companies by total revenue over companies with enough earning movies."""
    rows = _explode_names(
        movies.filter(F.col("revenue") > 0),
        "production_companies", "company_name", "revenue", "vote_average")
    return (
        rows.groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            round_half_away(_money_mean(F.col("revenue")), 0).alias("avg_revenue"),
            round_half_away(F.avg("vote_average"), 2).alias("avg_rating"),
            _money_sum(F.col("revenue")).alias("total_revenue"),
        )
        .filter(F.col("movie_count") >= min_movies)
        .orderBy(F.col("total_revenue").desc(), F.col("company_name").asc_nulls_last())
        .limit(k)
    )


def runtime_by_decade(movies: DataFrame) -> DataFrame:
    """Movie count and runtime statistics per release decade."""
    return (
        movies.filter(F.col("release_date").isNotNull() & (F.col("runtime") > 0))
        .groupBy(decade_label(F.year("release_date")).alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            round_half_away(F.avg("runtime"), 1).alias("avg_runtime_minutes"),
            F.min("runtime").alias("shortest_movie"),
            F.max("runtime").alias("longest_movie"),
        )
        .orderBy(F.col("decade").desc())
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """How often each star value is given, as a count and a share of all rating rows.

    The share's denominator counts every row, NULL ratings included; it is a
    scalar ``count(*)``, which reads no column data from Parquet.
    """
    per_value = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return (
        per_value.filter(F.col("rating").isNotNull())
        .select("rating", "rating_count",
                rounded_ratio(F.col("rating_count"), total, 2, factor=100).alias("percentage"))
        .orderBy(F.col("rating").desc())
    )


def rating_discrepancy(movies: DataFrame, ratings: DataFrame, k: int = 20, min_votes: int = 100,
                       min_ratings: int = 50) -> DataFrame:
    """Well-voted movies whose critic score differs most from their mean user rating."""
    per_movie = ratings_per_movie(ratings).filter(F.col("n_ratings") >= min_ratings)
    voted = movies.filter(F.col("vote_average").isNotNull() & (F.col("vote_count") >= min_votes))
    joined = voted.select("id", "title", "vote_average").join(per_movie, F.col("id") == F.col("movieid"), "inner")
    return (
        joined.select(
            "id", "title",
            F.col("vote_average").alias("imdb_rating"),
            round_half_away(F.col("mean_rating"), 2).alias("user_rating"),
            F.col("n_ratings").alias("user_rating_count"),
            round_half_away(F.abs(F.col("vote_average") - F.col("mean_rating")), 2).alias("rating_difference"),
        )
        .orderBy(F.col("rating_difference").desc(), F.col("id"))
        .limit(k)
    )


def language_success(movies: DataFrame, k: int = 15, min_movies: int = 10) -> DataFrame:
    """Top original languages by total revenue, with counts and mean rating and revenue."""
    return (
        movies.filter(F.col("original_language").isNotNull() & (F.col("revenue") > 0))
        .groupBy("original_language")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            round_half_away(F.avg("vote_average"), 2).alias("avg_rating"),
            round_half_away(_money_mean(F.col("revenue")), 0).alias("avg_revenue"),
            _money_sum(F.col("revenue")).alias("total_revenue"),
        )
        .filter(F.col("movie_count") >= min_movies)
        .orderBy(F.col("total_revenue").desc(), F.col("original_language"))
        .limit(k)
    )


def top_keywords(movies: DataFrame, keywords: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent keywords over keyword lists of catalog movies."""
    known = keywords.join(movies.select("id"), "id", "left_semi")
    return (
        _explode_names(known, "keywords", "keyword_name", "id")
        .groupBy("keyword_name")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("keyword_name").asc_nulls_last())
        .limit(k)
    )


def collection_stats(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Movie series with ``min_movies`` or more movies: count, mean rating, total revenue."""
    in_series = F.col("_in_series")
    return (
        movies.select(F.col("belongs_to_collection").isNotNull().alias("_in_series"),
                      F.col("belongs_to_collection.name").alias("collection_name"), "vote_average", "revenue")
        .groupBy("collection_name")
        .agg(
            F.count_if(in_series).alias("movies_in_collection"),
            round_half_away(F.avg(F.when(in_series, F.col("vote_average"))), 2).alias("avg_collection_rating"),
            _money_sum(F.when(in_series, F.col("revenue"))).alias("total_collection_revenue"),
        )
        .filter(F.col("movies_in_collection") >= min_movies)
        .orderBy(F.col("total_collection_revenue").desc_nulls_first(), F.col("collection_name").asc_nulls_last())
    )


def high_budget_genres(movies: DataFrame, credits: DataFrame, k: int = 8, min_budget: int = 50_000_000,
                       min_movies: int = 5) -> DataFrame:
    """Genre mix of high-budget movies with credits: the ``k`` most common genres."""
    base = _with_credits(movies.filter(F.col("budget") > min_budget), credits)
    return (
        _explode_names(base, "genres", "genre_name", "id")
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .filter(F.col("movie_count") >= min_movies)
        .orderBy(F.col("movie_count").desc(), F.col("genre_name").asc_nulls_last())
        .limit(k)
    )


def company_ratings(movies: DataFrame, credits: DataFrame, k: int = 15, min_movies: int = 3) -> DataFrame:
    """Top production companies by mean critic rating over companies with enough rated movies."""
    base = _with_credits(movies.filter(F.col("vote_average") > 0), credits)
    return (
        _explode_names(base, "production_companies", "company_name", "vote_average", "revenue")
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg(F.col("vote_average").cast("decimal(20,10)")).alias("_mean"),
            _money_mean(F.col("revenue")).alias("_revenue"),
        )
        .filter((F.col("movie_count") >= min_movies) & (F.col("_mean") > 0))
        .orderBy(F.col("_mean").desc(), F.col("company_name").asc_nulls_last())
        .limit(k)
        .select("company_name", "movie_count",
                round_half_away(F.col("_mean"), 2).alias("avg_rating"),
                round_half_away(F.col("_revenue"), 0).alias("avg_revenue"))
    )


def top_actors(movies: DataFrame, credits: DataFrame, k: int = 12, min_rating: float = 7.5,
               min_votes: int = 100, min_rows: int = 3) -> DataFrame:
    """Actors appearing most often in highly rated movies, weighted by each movie's genres.

    Each (cast member, genre) pair of a movie counts as one row.  Instead of
    materialising the pairs, every cast row carries its movie's genre count as
    a weight: rows = sum of weights, the mean rating is weighted the same way,
    and the genre names come from the movies' genre lists.
    """
    # Movies without genres weigh nothing, so they need no filter.
    rated = movies.filter((F.col("vote_average") >= min_rating) & (F.col("vote_count") >= min_votes)).select(
        "id", "vote_average", F.greatest(F.size("genres"), F.lit(0)).alias("_n"),
        F.filter(F.col("genres.name"), lambda g: g.isNotNull()).alias("_names"))
    cast_rows = (
        _unnest(rated.join(credits.select("id", "cast"), "id", "inner"), F.col("cast"), "vote_average", "_n", "_names")
        .select(F.col("_e.name").alias("actor_name"), "vote_average", "_n", "_names")
        .filter(F.col("actor_name").isNotNull())
    )
    return (
        cast_rows.groupBy("actor_name")
        .agg(
            F.sum("_n").alias("high_rated_movies"),
            F.try_divide(F.sum(F.col("vote_average").cast("decimal(20,10)") * F.col("_n")), F.sum("_n")).alias("_mean"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_names")))).alias("_genres"),
        )
        .filter(F.col("high_rated_movies") >= min_rows)
        .orderBy(F.col("high_rated_movies").desc(), F.col("_mean").desc(), F.col("actor_name"))
        .limit(k)
        .select("actor_name", F.col("high_rated_movies").cast("bigint").alias("high_rated_movies"),
                round_half_away(F.col("_mean"), 2).alias("avg_movie_rating"),
                F.array_join("_genres", ", ").alias("common_genres"))
    )


def budget_revenue_trend(movies: DataFrame, credits: DataFrame, first_year: int = 1980, last_year: int = 2020,
                         min_movies: int = 5) -> DataFrame:
    """Per year: mean budget, revenue and critic rating of movies with known money figures."""
    year = F.year("release_date")
    base = _with_credits(
        movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0) & year.between(first_year, last_year)),
        credits)
    return (
        base.groupBy(year.alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            round_half_away(_money_mean(F.col("budget")), 0).alias("avg_budget"),
            round_half_away(_money_mean(F.col("revenue")), 0).alias("avg_revenue"),
            round_half_away(F.avg("vote_average"), 2).alias("avg_critic_rating"),
        )
        .filter(F.col("movie_count") >= min_movies)
        .orderBy("release_year")
    )


HISTOGRAM_GENRES = ["Action", "Drama", "Comedy", "Thriller", "Romance"]
TIMELINE_GENRES = ["Action", "Drama", "Comedy", "Thriller", "Romance", "Adventure", "Animation", "Horror"]


def runtime_by_genre(movies: DataFrame, credits: DataFrame, genres: list[str] = HISTOGRAM_GENRES,
                     min_votes: int = 50) -> DataFrame:
    """Runtimes of well-voted movies in major genres, one row per movie and genre element."""
    base = _with_credits(
        movies.filter(F.col("runtime").between(60, 240) & (F.col("vote_count") >= min_votes)), credits)
    return (
        _explode_names(base, "genres", "genre_name", "id", "runtime", "vote_average")
        .filter(F.col("genre_name").isin(genres))
        .select("id", "runtime", "genre_name", "vote_average")
        .orderBy("runtime", "id", "genre_name")
    )


def budget_vs_revenue(movies: DataFrame, credits: DataFrame, k: int = 200, min_money: int = 1_000_000,
                      min_votes: int = 100, min_cast: int = 5) -> DataFrame:
    """Profitable, well-voted movies with large casts: top ``k`` movie-genre rows by revenue."""
    base = movies.filter(
        (F.col("budget") > min_money) & (F.col("budget") < F.col("revenue")) & (F.col("revenue") > min_money)
        & (F.col("vote_count") >= min_votes) & (F.col("vote_average") > 0)
    ).select("id", "budget", "revenue", "vote_average", "title", "genres")
    sized = base.join(credits.select("id", _distinct_cast_names(F.col("cast")).alias("cast_size")), "id", "inner")
    shown = ["id", "budget", "revenue", "vote_average", "title", "cast_size"]
    return (
        _unnest(sized, F.when(F.col("cast_size") >= min_cast, F.col("genres")), *shown)
        .select("id", "budget", "revenue", "vote_average", "title",
                F.col("cast_size").cast("bigint").alias("cast_size"), F.col("_e.name").alias("primary_genre"))
        .orderBy(F.col("revenue").desc(), F.col("id"), F.col("primary_genre").asc_nulls_first())
        .limit(k)
    )


def genre_timeline(movies: DataFrame, credits: DataFrame, genres: list[str] = TIMELINE_GENRES,
                   first_year: int = 1995, last_year: int = 2020, min_money: int = 1_000_000,
                   min_votes: int = 100) -> DataFrame:
    """Per movie and distinct genre: hits of the chosen genres with money, votes and cast size."""
    year = F.year("release_date")
    base = movies.filter(
        year.between(first_year, last_year) & (F.col("budget") > min_money) & (F.col("revenue") > min_money)
        & (F.col("vote_count") >= min_votes)
    )
    cast = credits.select("id", (F.size("cast") > 0).alias("_has_cast"),
                          _distinct_cast_names(F.col("cast")).alias("cast_size"))
    wanted = F.array(*[F.lit(g) for g in genres])
    distinct_genres = F.array_intersect(F.array_distinct(F.col("genres.name")), wanted)
    shown = ["budget", "revenue", "vote_average", "vote_count", "popularity", "title", "runtime"]
    return (
        _unnest(base.join(cast, "id", "inner"), F.when(F.col("_has_cast"), distinct_genres),
                "id", year.alias("release_year"), *shown, "cast_size")
        .select("id", "release_year", F.col("_e").alias("genre_name"), *shown,
                F.col("cast_size").cast("bigint").alias("cast_size"))
        .orderBy("release_year", "id", "genre_name")
    )
