"""The Python-literal parser agrees with Python's own reader on generated and odd text."""

import ast
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reelscope import schemas as S
from reelscope.functions.literals import parse_python_literal

NAMES = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
ELEMENT = st.fixed_dictionaries(
    {"id": st.one_of(st.none(), st.integers(-10**12, 10**12)), "name": st.one_of(st.none(), NAMES)},
    optional={"extra": st.one_of(st.booleans(), st.floats(allow_nan=False, allow_infinity=False), NAMES)},
)
LISTS = st.lists(ELEMENT, max_size=4)


def python_reading(text, want_list):
    """What the catalog loader must produce: strip one pair of outer double quotes, read the literal."""
    if text is None or text == "":
        return None
    if text.startswith('"') and text.endswith('"'):
        text = text[1:-1]
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    if want_list != isinstance(value, list) or not isinstance(value, (list, dict)):
        return None
    elements = value if want_list else [value]
    if not all(isinstance(e, dict) for e in elements):
        return None
    picked = [{"id": e.get("id"), "name": e.get("name")} for e in elements]
    return picked if want_list else picked[0]


def spark_reading(spark, texts, schema):
    df = spark.createDataFrame([(t,) for t in texts], StructType([StructField("t", StringType())]))
    out = df.select(F.to_json(parse_python_literal(F.col("t"), schema)).alias("j")).collect()
    return [None if r.j is None else json.loads(r.j) for r in out]


def _normalise(v, want_list):
    if v is None:
        return None
    items = v if want_list else [v]
    got = [{"id": e.get("id"), "name": e.get("name")} for e in items]
    return got if want_list else got[0]


@settings(max_examples=15, deadline=None)
@given(st.lists(LISTS, min_size=1, max_size=30))
def test_generated_lists_round_trip(spark, batch):
    texts = [repr(v) for v in batch]
    got = spark_reading(spark, texts, ArrayType(S.NAMED))
    for text, g in zip(texts, got):
        assert _normalise(g, True) == python_reading(text, True), text


# Odd inputs seen in landed exports (made up for the test, not real records).
ODD_LIST_TEXTS = [
    None, "", "[]", "0.06", "{'id': 1, 'name': 'x'}", "[{'id': 1, 'name': 'Dra",
    "\"[{'id': 2, 'name': 'Drama'}]\"", "[{'id': 3, 'name': \"O'Neil\"}]", "[{'id': 4, 'name': None}]",
    "[{'id': 5, 'name': 'None of True'}]", "[{'id': 6, 'name': 'caf\\xe9\\xa0bar'}]",
    "[{'id': 7, 'name': 'a\\'b'}]", "[{'name': 'tab\\there', 'id': 8}]", "[{'id': 9, 'name': '\\U0001f3ac clap'}]",
    "[{'id': 10, 'name': 'back\\\\slash'}]", "[{'id': 11, 'name': 'quote\"inside'}]",
]


def test_odd_list_texts(spark):
    got = spark_reading(spark, ODD_LIST_TEXTS, ArrayType(S.NAMED))
    for text, g in zip(ODD_LIST_TEXTS, got):
        assert _normalise(g, True) == python_reading(text, True), text


def test_odd_object_texts(spark):
    texts = [None, "", "[]", "{'id': 1, 'name': 'Home Collection', 'poster_path': None}",
             "\"{'id': 2, 'name': 'None of True Col'}\"", "[{'id': 3, 'name': 'x'}]", "{'id': 4, 'name': 'tru"]
    got = spark_reading(spark, texts, S.NAMED)
    for text, g in zip(texts, got):
        assert _normalise(g, False) == python_reading(text, False), text
