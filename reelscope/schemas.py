"""Typed schemas of the catalog tables, the market feed and metric samples."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NAMED = _struct(("id", LongType()), ("name", StringType()))
COUNTRY = _struct(("iso_3166_1", StringType()), ("name", StringType()))
LANGUAGE = _struct(("iso_639_1", StringType()), ("name", StringType()))
CAST_MEMBER = _struct(
    ("cast_id", IntegerType()), ("character", StringType()), ("credit_id", StringType()),
    ("gender", IntegerType()), ("id", LongType()), ("name", StringType()), ("order", IntegerType()),
    ("profile_path", StringType()),
)
CREW_MEMBER = _struct(
    ("credit_id", StringType()), ("department", StringType()), ("gender", IntegerType()),
    ("id", LongType()), ("job", StringType()), ("name", StringType()), ("profile_path", StringType()),
)

# Column order of the typed movie table.
MOVIES = _struct(
    ("id", LongType()), ("adult", BooleanType()), ("belongs_to_collection", NAMED), ("budget", LongType()),
    ("genres", ArrayType(NAMED)), ("homepage", StringType()), ("imdb_id", StringType()),
    ("original_language", StringType()), ("original_title", StringType()), ("overview", StringType()),
    ("popularity", DoubleType()), ("poster_path", StringType()), ("production_companies", ArrayType(NAMED)),
    ("production_countries", ArrayType(COUNTRY)), ("release_date", DateType()), ("revenue", LongType()),
    ("runtime", DoubleType()), ("spoken_languages", ArrayType(LANGUAGE)), ("status", StringType()),
    ("tagline", StringType()), ("title", StringType()), ("video", BooleanType()),
    ("vote_average", DoubleType()), ("vote_count", IntegerType()),
)
CREDITS = _struct(("id", LongType()), ("cast", ArrayType(CAST_MEMBER)), ("crew", ArrayType(CREW_MEMBER)))
KEYWORDS = _struct(("id", LongType()), ("keywords", ArrayType(NAMED)))
LINKS = _struct(("movieid", LongType()), ("imdbid", StringType()), ("tmdbid", LongType()))
RATINGS = _struct(("userid", LongType()), ("movieid", LongType()), ("rating", DoubleType()), ("timestamp", LongType()))

RAW_MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RAW_CREDIT_COLUMNS = ["cast", "crew", "id"]
RAW_KEYWORD_COLUMNS = ["id", "keywords"]
RAW_LINK_COLUMNS = ["movieid", "imdbid", "tmdbid"]


def all_strings(columns: list[str]) -> StructType:
    """Schema of a raw CSV export: every column as text."""
    return StructType([StructField(c, StringType(), True) for c in columns])


COIN_POLLS = _struct(
    ("poll_id", LongType()), ("exporter", StringType()), ("polled_at", TimestampType()),
    ("endpoint", StringType()), ("status", IntegerType()), ("duration_seconds", DoubleType()),
    ("body", StringType()),
)

# One coin of a market response.  Every field is read as text so that a
# number, a quoted number or junk can all be handled by one try_cast.
COIN_FIELDS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
    "high_24h", "low_24h", "price_change_percentage_24h", "price_change_percentage_7d_in_currency",
    "price_change_percentage_7d", "circulating_supply", "total_supply", "ath", "ath_change_percentage",
    "last_updated",
]
COIN = _struct(*[(name, StringType()) for name in COIN_FIELDS])

SAMPLES = _struct(("metric", StringType()), ("labels", StringType()), ("ts", TimestampType()), ("value", DoubleType()))
TARGETS = _struct(("instance", StringType()), ("job", StringType()))

MARKET_SAMPLES = _struct(
    ("metric", StringType()), ("exporter", StringType()), ("coin", StringType()), ("symbol", StringType()),
    ("endpoint", StringType()), ("ts", TimestampType()), ("value", DoubleType()),
)
