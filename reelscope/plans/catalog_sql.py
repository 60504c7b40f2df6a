"""Catalog SQL: the typed tables as temporary views, for analysts who write SQL.

``catalog_sql`` runs Spark SQL in which ``{movies}``, ``{credits}``,
``{keywords}``, ``{links}`` and ``{ratings}`` stand for the typed tables of a
data folder.  The tables are bound to the statement itself (no shared
temporary views), so concurrent calls on different folders cannot see each
other's data, and only the tables a statement names are planned.
``register_catalog`` registers plain temporary views for interactive use.
Nested columns are real arrays and structs, so lateral unnesting is
``LATERAL VIEW explode(...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.loading import typed_from_raw
from reelscope.sources.raw import table_path

VIEWS = {"movies": "movies_metadata", "credits": "credits", "keywords": "keywords", "links": "links",
         "ratings": "ratings"}

# Mean critic rating per genre over well-voted movies, for genres with 20+ such movies.
GENRE_RATINGS_SQL = """
SELECT g.name AS genre_name,
       count(*) AS movie_count,
       CAST(round(CAST(avg(m.vote_average) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating
FROM {movies} m LATERAL VIEW OUTER posexplode(m.genres) x AS pos, g
WHERE x.pos IS NOT NULL AND m.vote_count >= 50
GROUP BY g.name
HAVING count(*) >= 20
ORDER BY avg_rating DESC, genre_name
"""


def register_catalog(spark: SparkSession, data_dir: str, prefix: str = "") -> None:
    """Register the typed catalog tables of ``data_dir`` as temporary views."""
    for view, table in VIEWS.items():
        typed_from_raw(spark, table_path(data_dir, table), table).createOrReplaceTempView(prefix + view)


def catalog_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL over the typed catalog tables of ``data_dir`` (``{movies}`` etc.)."""
    tables = {view: typed_from_raw(spark, table_path(data_dir, table), table)
              for view, table in VIEWS.items() if "{" + view + "}" in sql}
    return spark.sql(sql, **tables)


def genre_ratings_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre rating question asked in SQL over the catalog views."""
    return catalog_sql(spark, data_dir, GENRE_RATINGS_SQL)
