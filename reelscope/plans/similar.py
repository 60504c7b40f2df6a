"""Movies alike in content: collection, genres, companies, keywords, cast and crew.

Movies are compared in blocks, so a task holds two of them.  Within a block each trait lists the movies
that have it, and the weights of a movie's traits are summed along these lists.  The longest lists
belong to common traits such as genres; movies that have the same ones share that part of the sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.plans.loading import typed_from_raw
from reelscope.session import fresh_dir
from reelscope.sources.raw import table_path
from reelscope.sources.tables import write_table

COMMON = 0.05  # traits of more than this share of all movies are summed once for all movies with the same ones
MOVIES_A_BLOCK, OTHERS_A_BLOCK = 10_000, 50_000
WEIGHT = "decimal(28,20)"  # sums of decimals do not depend on their order
MILLION = 1e6  # similarities have six places
ROWS = 64  # a block's similarities are laid out in so many rows to find how high the best must be


def _traits(df: DataFrame, ids: dict[str, Column]) -> DataFrame:
    """One row per id and element of the given id arrays: ``(id, kind, trait)``."""
    def of_kind(kind: str, found: Column) -> Column:
        return F.coalesce(F.transform(found, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("trait"))), F.array())

    every = F.concat(*[of_kind(kind, found) for kind, found in ids.items()])
    return df.select("id", F.explode_outer(every).alias("_t")).select("id", "_t.*").filter("trait IS NOT NULL")


def movie_traits(movies: DataFrame, credits: DataFrame, keywords: DataFrame) -> DataFrame:
    """The distinct traits of every movie; the same id in two columns is two traits."""
    own = _traits(movies, {"collection": F.array("belongs_to_collection.id"), "genres": F.col("genres.id"),
                           "companies": F.col("production_companies.id")})
    people = _traits(credits, {"cast": F.col("cast.id"), "crew": F.col("crew.id")})
    words = _traits(keywords, {"keywords": F.col("keywords.id")})
    return own.union(people.union(words).join(movies.select("id"), "id", "left_semi")).distinct()


class Others:
    """A block of movies ``(id, total, traits)`` that others are compared with."""

    def __init__(self, movies: pd.DataFrame):
        self.ids = movies["id"].to_numpy()
        self.size = -(-len(movies) // ROWS) * ROWS
        self.scale = np.zeros(self.size)
        self.scale[:len(movies)] = MILLION / np.sqrt(movies["total"].to_numpy())
        self.names, traits = np.unique(np.concatenate(movies["traits"].to_numpy()), return_inverse=True)
        self.having = np.repeat(np.arange(len(movies)), movies["traits"].map(len))[np.argsort(traits, kind="stable")]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(traits))])

    def shared(self, names: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per movie of the block, the summed weight of those of the given traits that it has."""
        at = np.searchsorted(self.names, names)
        known = self.names[np.minimum(at, len(self.names) - 1)] == names
        first, last = self.bounds[at[known]], self.bounds[at[known] + 1]
        having = [self.having[i:j] for i, j in zip(first.tolist(), last.tolist())]
        return np.bincount(np.concatenate([self.having[:0], *having]), np.repeat(weights[known], last - first), self.size)

    def best(self, movie: int, total: float, shared: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``k`` movies of the block most like this one."""
        likeness = shared * self.scale
        likeness /= np.sqrt(total)
        highest = likeness.reshape(ROWS, -1).max(axis=0)
        # As many movies as there are columns reach their column's highest; the movie itself may be one.
        least = np.partition(highest, -k - 1)[-k - 1] if len(highest) > k else 0.0
        near = np.flatnonzero(likeness >= max(least - 1, 0.5))
        ids, millionths = self.ids[near], np.floor(likeness[near] + 0.5)
        order = np.lexsort((ids, -millionths))[:k + 1]
        order = order[ids[order] != movie][:k]
        return ids[order], millionths[order] / MILLION


def most_similar(traits: DataFrame, n_movies: int, work: str, k: int = 10, common: float = COMMON) -> DataFrame:
    """``(id, rank, similar_id, similarity)``: up to ``k`` others per movie with the highest cosine similarity.

    A trait weighs ``ln(n_movies / movies that have it)``.  Similarities are rounded to six places,
    equal ones rank by smaller id.  ``work`` is a new folder for the job's own tables; ``common``
    changes the work done, not the result.
    """
    trait = ["kind", "trait"]
    spread = write_table(traits.groupBy(*trait).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < n_movies).withColumn(
        "no", F.monotonically_increasing_id()), f"{work}/spread")
    weight = F.pow(F.log(F.lit(float(n_movies)) / F.col("n")), 2)
    # A trait of one movie counts in its total only.
    shared = F.when(F.col("n") > 1, F.struct((-weight).alias("w"), "no", (F.col("n") <= common * n_movies).alias("rare")))
    movies = traits.join(spread, trait).groupBy("id").agg(
        F.sum(weight.cast(WEIGHT)).cast("double").alias("total"), F.sort_array(F.collect_list(shared)).alias("_t"))
    movies = write_table(movies.filter("total > 0 AND size(_t) > 0").select(
        "id", "total", F.col("_t.no").alias("traits"), F.transform("_t.w", lambda w: -w).alias("weights"),
        F.size(F.filter("_t", lambda t: t.rare)).alias("rare")), f"{work}/movies")
    n = movies.count()
    blocks, other_blocks = n // MOVIES_A_BLOCK + 1, n // OTHERS_A_BLOCK + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            block, last, by_common = Others(others), None, None
            some["common"] = [names[rare:].tobytes() for names, rare in zip(some["traits"], some["rare"])]
            for movie, total, names, weights, rare, of_common in some.sort_values("common")[
                    ["id", "total", "traits", "weights", "rare", "common"]].itertuples(index=False):
                if of_common != last:
                    last, by_common = of_common, block.shared(names[rare:], weights[rare:])
                found.append((movie, *block.best(movie, total, by_common + block.shared(names[:rare], weights[:rare]), k)))
        ids, similar, similarity = zip(*found) if found else ((), (), ())
        return pd.DataFrame({"id": np.repeat(np.array(ids, dtype="int64"), [len(s) for s in similar]),
                             "similar_id": np.concatenate([np.array([], dtype="int64"), *similar]),
                             "similarity": np.concatenate([np.array([]), *similarity])})

    cell = ["_a", "_b"]
    left = movies.withColumn("_a", block(blocks)).withColumn("_b", every(other_blocks))
    right = movies.select("id", "total", "traits").withColumn("_b", block(other_blocks)).withColumn("_a", every(blocks))
    best = left.repartition(blocks * other_blocks, *cell).groupBy(*cell).cogroup(
        right.repartition(blocks * other_blocks, *cell).groupBy(*cell)).applyInPandas(
        compare, "id bigint, similar_id bigint, similarity double")
    order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "similar_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "id", "rank", "similar_id", "similarity")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most like each movie in content, so that unrated ones can be suggested too."""
    movies, credits, keywords = (
        typed_from_raw(spark, table_path(data_dir, t), t) for t in ("movies_metadata", "credits", "keywords"))
    work = fresh_dir(spark, "similar_movies")
    films = write_table(movies.select("id", "title", "belongs_to_collection", "genres", "production_companies"), f"{work}/films")
    traits = write_table(movie_traits(films, credits, keywords), f"{work}/traits")
    titles = films.select(F.col("id").alias("similar_id"), F.col("title").alias("similar_title"))
    return most_similar(traits, films.count(), work).join(titles, "similar_id").select(
        "id", "rank", "similar_id", "similar_title", "similarity")
