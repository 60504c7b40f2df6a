"""Raw catalog rows -> typed, keyed tables plus a quarantine of rejected rows.

The load is one plan per table: validate cheap columns, drop rejects, keep the
first accepted row per key (see ``dedupe``), and only then
parse nested literals and numbers, so each key is parsed once.  Rejected rows
are a separate DataFrame with a reason, instead of aborting a whole chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from reelscope import schemas as S
from reelscope.functions.cleaning import clean_boolean, clean_date, clean_double, clean_integer, is_integer_text
from reelscope.functions.literals import with_parsed_literals
from reelscope.operators.dedupe import dedupe_first
from reelscope.sources.raw import ORDINAL


def _checks_movies(c: Callable[[str], Column]) -> list[tuple[str, Column]]:
    return [
        ("bad_id", ~F.coalesce(is_integer_text(c("id")), F.lit(False))),
        ("long_imdb_id", F.length(c("imdb_id")) > 10),
        ("long_language", F.length(c("original_language")) > 10),
        ("long_status", F.length(c("status")) > 50),
    ]


def _typed_movies(c: Callable[[str], Column]) -> list[Column]:
    return [
        c("id").cast("bigint").alias("id"),
        clean_boolean(c("adult")).alias("adult"),
        c("belongs_to_collection").alias("belongs_to_collection"),
        clean_integer(c("budget"), "bigint").alias("budget"),
        c("genres").alias("genres"),
        c("homepage").alias("homepage"),
        c("imdb_id").alias("imdb_id"),
        c("original_language").alias("original_language"),
        c("original_title").alias("original_title"),
        c("overview").alias("overview"),
        clean_double(c("popularity")).alias("popularity"),
        c("poster_path").alias("poster_path"),
        c("production_companies").alias("production_companies"),
        c("production_countries").alias("production_countries"),
        clean_date(c("release_date")).alias("release_date"),
        clean_integer(c("revenue"), "bigint").alias("revenue"),
        clean_double(c("runtime")).alias("runtime"),
        c("spoken_languages").alias("spoken_languages"),
        c("status").alias("status"),
        c("tagline").alias("tagline"),
        c("title").alias("title"),
        clean_boolean(c("video")).alias("video"),
        clean_double(c("vote_average")).alias("vote_average"),
        clean_integer(c("vote_count"), "int").alias("vote_count"),
    ]


def _checks_id(c: Callable[[str], Column]) -> list[tuple[str, Column]]:
    return [("bad_id", ~F.coalesce(is_integer_text(c("id")), F.lit(False)))]


def _typed_credits(c: Callable[[str], Column]) -> list[Column]:
    return [
        c("id").cast("bigint").alias("id"),
        c("cast").alias("cast"),
        c("crew").alias("crew"),
    ]


def _typed_keywords(c: Callable[[str], Column]) -> list[Column]:
    return [
        c("id").cast("bigint").alias("id"),
        c("keywords").alias("keywords"),
    ]


def _checks_links(c: Callable[[str], Column]) -> list[tuple[str, Column]]:
    return [
        ("bad_id", ~F.coalesce(is_integer_text(c("movieid")), F.lit(False))),
        ("long_imdb_id", F.length(c("imdbid")) > 10),
    ]


def _typed_links(c: Callable[[str], Column]) -> list[Column]:
    return [
        c("movieid").cast("bigint").alias("movieid"),
        c("imdbid").alias("imdbid"),
        clean_integer(c("tmdbid"), "bigint").alias("tmdbid"),
    ]


@dataclass(frozen=True)
class TableSpec:
    """How one catalog input becomes a typed table; ``nested`` maps each
    Python-literal column to the schema it is parsed into."""

    name: str
    raw_columns: list[str]
    key: str | None
    checks: Callable[[Callable[[str], Column]], list[tuple[str, Column]]] | None
    typed: Callable[[Callable[[str], Column]], list[Column]]
    nested: dict[str, DataType]


MOVIES = TableSpec("movies_metadata", S.RAW_MOVIE_COLUMNS, "id", _checks_movies, _typed_movies, {
    "belongs_to_collection": S.NAMED, "genres": ArrayType(S.NAMED), "production_companies": ArrayType(S.NAMED),
    "production_countries": ArrayType(S.COUNTRY), "spoken_languages": ArrayType(S.LANGUAGE)})
CREDITS = TableSpec("credits", S.RAW_CREDIT_COLUMNS, "id", _checks_id, _typed_credits, {
    "cast": ArrayType(S.CAST_MEMBER), "crew": ArrayType(S.CREW_MEMBER)})
KEYWORDS = TableSpec("keywords", S.RAW_KEYWORD_COLUMNS, "id", _checks_id, _typed_keywords,
                     {"keywords": ArrayType(S.NAMED)})
LINKS = TableSpec("links", S.RAW_LINK_COLUMNS, "movieid", _checks_links, _typed_links, {})
SPECS = {s.name: s for s in (MOVIES, CREDITS, KEYWORDS, LINKS)}


def reject_reason(raw: DataFrame, spec: TableSpec) -> Column:
    """The first failing check of a raw row, or NULL when the row is acceptable."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(spec.checks(F.col)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def with_reason(raw: DataFrame, spec: TableSpec) -> DataFrame:
    return raw.withColumn("_reason", reject_reason(raw, spec))


def rejected_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows the typed table refuses: the raw columns, ``raw_id`` and ``reason``."""
    flagged = with_reason(raw, spec)
    return flagged.filter(F.col("_reason").isNotNull()).select(
        F.col(spec.key).alias("raw_id"), F.col("_reason").alias("reason"), *spec.raw_columns
    )


def typed_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows, first per key in file order, converted to the typed schema.

    ``raw`` must carry the file-order columns ``_file`` and ``_row``.
    """
    accepted = with_reason(raw, spec).filter(F.col("_reason").isNull())
    keyed = accepted.select(F.col(spec.key).cast("bigint").alias("_key"), *spec.raw_columns, *ORDINAL)
    first = dedupe_first(keyed, "_key", ORDINAL)
    return with_parsed_literals(first, spec.nested).select(*spec.typed(F.col))


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Every rating row, repeats included, cast to the ratings schema."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RATINGS.fields])
