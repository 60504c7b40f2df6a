"""Full typed tables (every column, nested fields included) against Python's own reading."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

import catalog_model as CM
from compare import diff, rows_of
from reelscope import schemas as S
from reelscope.plans import catalog_jobs as J


def _nested(value, dtype):
    """A parsed literal reduced to the typed schema: listed fields only, JSON types."""
    if value is None:
        return None
    element = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    def pick(e):
        if not isinstance(e, dict):
            return None
        return tuple(e.get(f.name) for f in element.fields)
    return tuple(pick(e) for e in value) if isinstance(dtype, ArrayType) else pick(value)


def _spark_nested(text, dtype):
    return None if text is None else _nested(json.loads(text), dtype)


def _typed_rows(spark, df, schema):
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, StructType))
            else F.col(f.name) for f in schema.fields]
    out = []
    for row in df.select(*cols).toPandas().to_dict("records"):
        out.append(tuple(_spark_nested(row[f.name], f.dataType) if isinstance(f.dataType, (ArrayType, StructType))
                         else row[f.name] for f in schema.fields))
    return out


def _model_movies(data_dir):
    raw = pd.read_parquet(f"{data_dir}/movies_metadata.parquet")
    seen, rows = set(), []
    for row in raw.to_dict("records"):
        def long(c, n):
            return row[c] is not None and len(row[c]) > n
        if not CM._is_int(row["id"]) or long("imdb_id", 10) or long("original_language", 10) or long("status", 50):
            continue
        key = int(row["id"])
        if key in seen:
            continue
        seen.add(key)
        typed = []
        for f in S.MOVIES.fields:
            text = row[f.name]
            if f.name == "id":
                typed.append(key)
            elif f.name in ("adult", "video"):
                typed.append(str(text).lower() == "true")
            elif f.name in ("budget", "revenue", "vote_count"):
                v = CM._integer(text)
                typed.append(v if f.name != "vote_count" or v is None or -2**31 <= v < 2**31 else None)
            elif f.name in ("popularity", "runtime", "vote_average"):
                typed.append(CM._double(text))
            elif f.name == "release_date":
                typed.append(CM._date(text))
            elif isinstance(f.dataType, (ArrayType, StructType)):
                typed.append(_nested(CM._literal(text, isinstance(f.dataType, ArrayType)), f.dataType))
            else:
                typed.append(text)
        rows.append(tuple(typed))
    return rows


def _model_keyed(data_dir, table, schema):
    raw = pd.read_parquet(f"{data_dir}/{table}.parquet")
    seen, rows = set(), []
    for row in raw.to_dict("records"):
        if not CM._is_int(row["id"]) or int(row["id"]) in seen:
            continue
        seen.add(int(row["id"]))
        rows.append(tuple(int(row["id"]) if f.name == "id" else
                          _nested(CM._literal(row[f.name], True), f.dataType) for f in schema.fields))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_movies_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = _typed_rows(spark, J.ingest_movies(spark, data_dir), S.MOVIES)
    want = _model_movies(data_dir)
    assert diff(rows_of(pd.DataFrame(got)), rows_of(pd.DataFrame(want))) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,schema,job", [("credits", S.CREDITS, J.ingest_credits),
                                              ("keywords", S.KEYWORDS, J.ingest_keywords)])
def test_typed_lists_match_python(spark, data_root, folder, table, schema, job):
    data_dir = f"{data_root}/{folder}"
    got = _typed_rows(spark, job(spark, data_dir), schema)
    want = _model_keyed(data_dir, table, schema)
    assert diff(rows_of(pd.DataFrame(got)), rows_of(pd.DataFrame(want))) is None
