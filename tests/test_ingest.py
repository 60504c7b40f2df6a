"""Catalog loads: dirty CSV text, first row per key, rejects, reruns and appends."""

import csv
import random

import pytest

from pyspark.sql import functions as F

from reelscope import schemas as S
from reelscope.operators import ingest as I
from reelscope.plans import catalog_jobs, loading
from reelscope.sources.raw import read_raw_csv
from reelscope.sources.tables import read_table, replace_table

# Rows made up for the test: quoting, embedded newlines, junk values, a repeated
# key with a conflicting title, a date in the id column and over-long text.
MOVIE_ROWS = [
    {"id": "10", "title": "First, with comma", "adult": "TRUE", "video": "yes", "budget": "123.0",
     "revenue": "5.5", "vote_count": "7.0", "popularity": "NaN", "runtime": "90", "release_date": "2019-02-30",
     "genres": "[{'id': 18, 'name': 'Drama'}, {'id': 18, 'name': 'Drama'}]", "overview": "line one\nline \"two\"",
     "imdb_id": "tt0000010", "original_language": "en", "status": "Released",
     "belongs_to_collection": "\"{'id': 5, 'name': \"Kid's Collection\"}\""},
    {"id": "11", "title": "Second", "adult": "False", "video": None, "budget": "junk", "revenue": "0",
     "vote_count": "12", "popularity": "1.5", "runtime": "", "release_date": "2001-05-04", "genres": "[]",
     "overview": None, "imdb_id": "tt0000011", "original_language": "fr", "status": "Released",
     "belongs_to_collection": "0.06"},
    {"id": "10", "title": "Conflicting copy", "adult": "False", "video": "False", "budget": "1", "revenue": "1",
     "vote_count": "1", "popularity": "1", "runtime": "1", "release_date": "2000-01-01", "genres": "[]",
     "overview": "", "imdb_id": "tt0000010", "original_language": "en", "status": "Released",
     "belongs_to_collection": None},
    {"id": "1995-10-03", "title": "Shifted row", "adult": " - Written by someone", "imdb_id": "x"},
    {"id": "12", "title": "Long language", "original_language": "english-language", "imdb_id": "tt12"},
    {"id": "13", "title": "Long imdb", "imdb_id": "tt000000000013"},
    {"id": "14", "title": "Long status", "status": "s" * 51, "imdb_id": "tt14"},
]


def _write_csv(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.DictWriter(f, fieldnames=columns)
        w.writeheader()
        for r in rows:
            w.writerow({c: r.get(c) for c in columns})


def test_dirty_csv_to_typed_movies(spark, tmp_path):
    path = str(tmp_path / "movies_metadata.csv")
    _write_csv(path, S.RAW_MOVIE_COLUMNS, MOVIE_ROWS)
    raw = read_raw_csv(spark, path, S.RAW_MOVIE_COLUMNS)
    typed = {r.id: r for r in I.typed_table(raw, I.MOVIES).collect()}
    assert sorted(typed) == [10, 11]
    first = typed[10]
    assert first.title == "First, with comma"  # the first row in file order wins
    assert first.overview == 'line one\nline "two"'
    assert first.adult is True and first.video is False
    assert first.budget == 123 and first.revenue is None and first.vote_count == 7
    assert first.popularity is None and first.runtime == 90.0 and first.release_date is None
    assert [g.name for g in first.genres] == ["Drama", "Drama"]
    assert first.belongs_to_collection.name == "Kid's Collection"
    second = typed[11]
    assert second.budget is None and second.revenue == 0 and second.runtime is None
    assert second.genres == [] and second.belongs_to_collection is None and second.video is False
    rejects = {r.raw_id: r.reason for r in I.rejected_rows(raw, I.MOVIES).collect()}
    assert rejects == {"1995-10-03": "bad_id", "12": "long_language", "13": "long_imdb_id", "14": "long_status"}


def test_load_is_repeatable_and_append_adds_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "movies_metadata.csv")
    _write_csv(path, S.RAW_MOVIE_COLUMNS, MOVIE_ROWS[:2])
    out = str(tmp_path / "tables")
    first = loading.load_table(spark, path, "movies_metadata", out, fmt="csv")
    again = loading.load_table(spark, path, "movies_metadata", str(tmp_path / "reload"), fmt="csv")
    assert (first.rows, first.rejected) == (again.rows, again.rejected) == (2, 0)
    assert sorted(read_table(spark, f"{out}/movies_metadata").collect()) == sorted(
        read_table(spark, str(tmp_path / "reload" / "movies_metadata")).collect())
    more = str(tmp_path / "more.csv")
    _write_csv(more, S.RAW_MOVIE_COLUMNS, MOVIE_ROWS[2:])
    target = f"{out}/movies_metadata"
    loading.append_load(spark, more, "movies_metadata", target, fmt="csv")
    table = loading.append_load(spark, more, "movies_metadata", target, fmt="csv")
    rows = {r.id: r.title for r in table.collect()}
    assert rows == {10: "First, with comma", 11: "Second"}


def test_a_reload_replaces_what_readers_see_and_a_failed_one_does_not(spark, tmp_path):
    table = str(tmp_path / "movies_metadata")
    path, newer = str(tmp_path / "old.csv"), str(tmp_path / "new.csv")
    _write_csv(path, S.RAW_MOVIE_COLUMNS, MOVIE_ROWS[:1])
    _write_csv(newer, S.RAW_MOVIE_COLUMNS, MOVIE_ROWS[1:2])
    loading.load_table(spark, path, "movies_metadata", str(tmp_path), fmt="csv")
    earlier = read_table(spark, table)
    ids = {r.id for r in earlier.collect()}
    loading.load_table(spark, newer, "movies_metadata", str(tmp_path), fmt="csv")
    now = {r.id for r in read_table(spark, table).collect()}
    assert now and ids and not (now & ids)
    assert {r.id for r in earlier.collect()} == ids  # a reader that has the old table open goes on
    with pytest.raises(Exception):
        replace_table(read_table(spark, table).withColumn("title", F.raise_error(F.lit("stopped"))), table)
    assert {r.id for r in read_table(spark, table).collect()} == now


def test_directory_load_reports_each_table(spark, data_root, tmp_path):
    status = {r.table: r for r in loading.load_directory(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()}
    assert set(status) == set(loading.CATALOG_TABLES)
    assert all(r.status == "loaded" for r in status.values())
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").count()
    assert status["ratings"].rows == ratings and status["ratings"].rejected == 0
    missing = {r.table: r.status for r in loading.load_directory(spark, str(tmp_path / "nothing"), str(tmp_path / "o")).collect()}
    assert set(missing.values()) == {"missing"}


def test_typed_tables_have_one_row_per_key(spark, data_root):
    data_dir = f"{data_root}/odd"
    for name, key in [("movies_metadata", "id"), ("credits", "id"), ("keywords", "id"), ("links", "movieid")]:
        df = loading.typed_from_raw(spark, f"{data_dir}/{name}.parquet", name)
        assert df.groupBy(key).count().filter("count > 1").count() == 0
        assert df.filter(F.col(key).isNull()).count() == 0


def test_ingest_ratings_keeps_every_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert catalog_jobs.ingest_ratings(spark, data_dir).count() == spark.read.parquet(
        f"{data_dir}/ratings.parquet").count()


def test_queries_run_on_stored_tables(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    loading.load_directory(spark, data_dir, str(tmp_path))
    stored = catalog_jobs.stored_catalog(spark, str(tmp_path))
    fresh = catalog_jobs.catalog(spark, data_dir)
    from reelscope.plans import catalog as Q

    for query in (lambda c: Q.top_user_rated(c.movies, c.ratings), lambda c: Q.top_actors(c.movies, c.credits),
                  lambda c: Q.top_keywords(c.movies, c.keywords)):
        assert sorted(query(stored).collect()) == sorted(query(fresh).collect())


def test_directory_load_continues_past_a_failing_input(spark, data_root, tmp_path):
    import shutil

    landed = tmp_path / "landed"
    landed.mkdir()
    for name in ("credits", "keywords", "ratings"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", landed / f"{name}.parquet")
    # A corrupt file made up for the test: not Parquet at all.
    (landed / "movies_metadata.parquet").write_bytes(b"this is not a parquet file")
    status = {r.table: r.status for r in loading.load_directory(spark, str(landed), str(tmp_path / "out")).collect()}
    assert status == {"movies_metadata": "failed", "credits": "loaded", "keywords": "loaded", "links": "missing",
                      "ratings": "loaded"}


def test_large_csv_is_read_in_blocks(spark, tmp_path):
    """Text made up for the test, with quotes, line breaks and commas at every turn, cut into many blocks."""
    rng = random.Random(8)
    pieces = ['"', "\n", ",", "\r\n", "\\", " ", "é", "NA", "None", "word", "\n\n", '""']
    rows = [["".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 9, 60]))) for _ in range(3)] for _ in range(1500)]
    rows = [r if r[0] not in ("", " ") else ["x", *r[1:]] for r in rows]
    for name, ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator=ending).writerows([["a", "b", "c"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 5
        got = read_raw_csv(spark, str(tmp_path), ["a", "b", "c"]).orderBy("_file", "_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [[v or None for v in row] for row in rows]
    assert [[r["a"], r["b"], r["c"]] for r in got] == want * 2
    assert [r["_row"] for r in got] == [*range(1, 1501)] * 2
