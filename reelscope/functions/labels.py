"""Label-set text: ``{name="value",...}`` with names sorted and values escaped.

A series is identified by (metric, labels text); the text is already in a
canonical form, so it serves as a join and grouping key as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'


def _unescape(value: Column) -> Column:
    v = F.replace(value, F.lit("\\\\"), F.lit("\u0001"))
    v = F.replace(v, F.lit('\\"'), F.lit('"'))
    v = F.replace(v, F.lit("\\n"), F.lit("\n"))
    return F.replace(v, F.lit("\u0001"), F.lit("\\"))


def label_value(labels: Column, name: str) -> Column:
    """Value of one label (unescaped), or NULL when the series lacks it."""
    if not re.fullmatch(r"[a-zA-Z_][a-zA-Z0-9_]*", name):
        raise ValueError(f"bad label name: {name!r}")
    pattern = r'(?:^\{|,)' + name + r'="((?:[^"\\]|\\.)*)"'
    raw = F.regexp_extract(labels, pattern, 1)
    present = labels.rlike(pattern)
    return F.when(present, _unescape(raw))


def label_names(labels: Column) -> Column:
    """Array of the label names present in the text."""
    return F.regexp_extract_all(labels, F.lit(_LABEL), 1)


def escape_label_value(value: Column) -> Column:
    """Escape a raw value for the label text (backslash, quote, newline)."""
    v = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def set_label(labels: Column, name: str, value: Column) -> Column:
    """Label text with ``name`` set to ``value``, replacing any earlier value and
    keeping names sorted.

    Pairs are sorted as ``(name, pair)`` structs, so the natural struct order
    sorts by name without a comparator function.
    """
    pairs = F.regexp_extract_all(labels, F.lit(_LABEL), 0)
    kept = F.filter(pairs, lambda p: ~p.startswith(name + "="))
    new_pair = F.concat(F.lit(name + '="'), escape_label_value(value), F.lit('"'))
    keyed = F.transform(F.concat(kept, F.array(new_pair)),
                        lambda p: F.struct(F.substring_index(p, "=", 1).alias("k"), p.alias("p")))
    ordered = F.transform(F.array_sort(keyed), lambda x: x["p"])
    return F.concat(F.lit("{"), F.array_join(ordered, ","), F.lit("}"))
