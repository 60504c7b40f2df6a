"""Python-literal text -> nested Spark values, as JVM column expressions.

Catalog exports hold nested columns as ``repr()`` output of Python lists and
dicts: single-quoted strings, ``None``/``True``/``False``, names with
apostrophes in double quotes and ``\\xNN`` escapes.  ``from_json`` cannot read
that directly, and a global quote swap corrupts names such as ``"O'Neil"`` or
``'None of True'``.  The text is therefore split into quoted and unquoted
tokens; each token is rewritten into its JSON spelling, the tokens are joined
again and handed to ``from_json`` with the target schema.  Everything stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# One token: a single-quoted string, a double-quoted string, or a run of
# characters outside any string.  Possessive quantifiers keep long texts linear.
_TOKEN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++"""
_PLACEHOLDER = "\u0001"


def _string_body_to_json(body: Column, single_quoted: bool) -> Column:
    """Rewrite the inside of a Python string literal as the inside of a JSON string."""
    b = F.replace(body, F.lit("\\\\"), F.lit(_PLACEHOLDER))  # keep escaped backslashes aside
    b = F.replace(b, F.lit("\\'"), F.lit("'"))
    if single_quoted:
        b = F.replace(b, F.lit('\\"'), F.lit('"'))
        b = F.replace(b, F.lit('"'), F.lit('\\"'))
    b = F.regexp_replace(b, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    b = F.when(b.contains("\\U"), _astral_escapes(b)).otherwise(b)
    return F.replace(b, F.lit(_PLACEHOLDER), F.lit("\\\\"))


def _utf16_escape(hex8: Column) -> Column:
    """JSON escape of a code point given as eight hex digits (a surrogate pair above U+FFFF)."""
    cp = F.conv(hex8, 16, 10).cast("long")
    off = cp - 0x10000
    high = F.lpad(F.hex(F.lit(0xD800) + F.shiftright(off, 10)), 4, "0")
    low = F.lpad(F.hex(F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))), 4, "0")
    bmp = F.concat(F.lit("\\u"), F.lpad(F.hex(cp), 4, "0"))
    return F.when(cp < 0x10000, bmp).otherwise(F.concat(F.lit("\\u"), high, F.lit("\\u"), low))


def _astral_escapes(b: Column) -> Column:
    """Rewrite Python's ``\\UXXXXXXXX`` escapes, which JSON lacks, as UTF-16 escapes."""
    pattern = r"\\U([0-9a-fA-F]{8})"
    pieces = F.split(b, pattern)
    codes = F.concat(F.transform(F.regexp_extract_all(b, F.lit(pattern), 1), _utf16_escape), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, codes, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), "")


def _token_to_json(tok: Column) -> Column:
    inner = tok.substr(F.lit(2), F.length(tok) - 2)
    plain = ~inner.contains("\\") & ~inner.contains('"')  # nothing to escape or unescape
    bare = F.regexp_replace(tok, r"\bNone\b", "null")
    bare = F.regexp_replace(bare, r"\bTrue\b", "true")
    bare = F.regexp_replace(bare, r"\bFalse\b", "false")
    bare = F.regexp_replace(bare, r",(\s*[\]}])", "$1")
    has_word = tok.rlike(r",\s*[\]}]") | tok.contains("None") | tok.contains("True") | tok.contains("False")
    return (
        F.when(tok.startswith("'") & plain, F.concat(F.lit('"'), inner, F.lit('"')))
        .when(tok.startswith("'"), F.concat(F.lit('"'), _string_body_to_json(inner, True), F.lit('"')))
        .when(tok.startswith('"'), F.when(~inner.contains("\\"), tok).otherwise(
            F.concat(F.lit('"'), _string_body_to_json(inner, False), F.lit('"'))))
        .when(has_word, bare)
        .otherwise(tok)
    )


def strip_outer_quotes(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, as landed exports sometimes add."""
    wrapped = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.when(wrapped, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)


def literal_tokens(stripped: Column) -> Column:
    """The quoted and unquoted tokens of a Python literal, in order."""
    return F.regexp_extract_all(stripped, F.lit(_TOKEN), 0)


def json_from_tokens(tokens: Column, stripped: Column, text: Column) -> Column:
    """JSON text from a literal's tokens; NULL for NULL or empty text, or when the
    tokens do not cover the text (an unterminated string, for instance)."""
    covered = F.length(F.array_join(tokens, "")) == F.length(stripped)
    converted = F.array_join(F.transform(tokens, _token_to_json), "")
    return F.when(text.isNull() | (text == "") | (stripped == ""), F.lit(None)).when(covered, converted)


def parse_json_shape(as_json: Column, schema: DataType) -> Column:
    """``from_json`` into ``schema`` when the top-level shape matches it, else NULL.

    A list is required for an array schema and a dict for a struct schema;
    ``from_json`` would otherwise wrap a lone object into a one-element array.
    """
    space = F.lit(" \t\r\n")
    head, tail = F.substring(F.ltrim(as_json, space), 1, 1), F.substring(F.rtrim(as_json, space), -1, 1)
    if isinstance(schema, ArrayType):
        shape_ok = (head == "[") & (tail == "]")
    elif isinstance(schema, StructType):
        shape_ok = (head == "{") & (tail == "}")
    else:
        raise TypeError("schema must be an ArrayType or a StructType")
    return F.when(shape_ok, F.from_json(as_json, schema, {"mode": "PERMISSIVE"}))


def python_literal_to_json(text: Column) -> Column:
    """JSON text for a Python literal, or NULL when the text does not tokenize."""
    stripped = strip_outer_quotes(text)
    return json_from_tokens(literal_tokens(stripped), stripped, text)


def parse_python_literal(text: Column, schema: DataType) -> Column:
    """Parse one Python-literal column into ``schema`` (an array or a struct type).

    ``[]`` stays an empty array, ``None`` fields become NULL, extra keys are
    ignored, and a wrong top-level shape gives NULL.  For several columns of a
    table use ``with_parsed_literals``, which evaluates each step once.
    """
    return parse_json_shape(python_literal_to_json(text), schema)


_JSON_EXPRESSIONS: dict[tuple[int, str], Column] = {}


def _staged_json(name: str) -> Column:
    """The rewrite of one staged column to JSON, built once per column name.

    Building the token rewrite takes a few hundred calls into the JVM; the
    result is an unresolved expression over column names only, so it is kept
    and reused by every plan that parses a column of that name.
    """
    gateway = id(SparkContext._gateway)
    key = (gateway, name)
    if key not in _JSON_EXPRESSIONS:
        _JSON_EXPRESSIONS[key] = json_from_tokens(F.col(f"__t_{name}"), F.col(f"__s_{name}"), F.col(name))
    return _JSON_EXPRESSIONS[key]


def with_parsed_literals(df: DataFrame, schemas: dict[str, DataType]) -> DataFrame:
    """Replace the Python-literal text columns named in ``schemas`` by parsed values.

    The steps (strip quotes, tokenize, rewrite to JSON, read) are separate
    projections whose outputs are referenced as attributes, so the optimizer
    never copies a tokenizer or rewriter into several places and each runs
    once per row.
    """
    names = list(schemas)
    staged = df.select("*", *[strip_outer_quotes(F.col(n)).alias(f"__s_{n}") for n in names])
    staged = staged.select("*", *[literal_tokens(F.col(f"__s_{n}")).alias(f"__t_{n}") for n in names])
    staged = staged.select("*", *[_staged_json(n).alias(f"__j_{n}") for n in names])
    return staged.select(*[
        parse_json_shape(F.col(f"__j_{c}"), schemas[c]).alias(c) if c in schemas else F.col(c) for c in df.columns])
