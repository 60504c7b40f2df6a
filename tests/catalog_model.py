"""A plain-Python model of the catalog tables and queries, independent of Spark.

Typed rows are built with ``ast.literal_eval`` and ``Decimal`` directly from the
raw Parquet text, following the load rules; the queries are written as loops.
"""

from __future__ import annotations

import ast
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd


def _literal(text, want_list):
    if text is None or text == "":
        return None
    if text.startswith('"') and text.endswith('"'):
        text = text[1:-1]
    try:
        value = ast.literal_eval(text)
    except Exception:
        return None
    if want_list and not isinstance(value, list):
        return None
    if not want_list and not isinstance(value, dict):
        return None
    return value


def _is_int(text):
    return text is not None and text.lstrip("+-").isdigit() and text[:1] not in " " and -2**63 <= int(text) < 2**63


def _integer(text):
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError, ValueError):
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def _double(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) or math.isinf(v) else v


def _date(text):
    if text is None or len(text) != 10:
        return None
    try:
        return pd.Timestamp(text).date() if text[4] == "-" and text[7] == "-" else None
    except ValueError:
        return None


def r(x, places):
    if x is None:
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def movies(data_dir):
    raw = pd.read_parquet(f"{data_dir}/movies_metadata.parquet")
    out = {}
    for row in raw.to_dict("records"):
        def too_long(c, n):
            return row[c] is not None and len(row[c]) > n
        if not _is_int(row["id"]) or too_long("imdb_id", 10) or too_long("original_language", 10) \
                or too_long("status", 50):
            continue
        key = int(row["id"])
        if key in out:
            continue
        out[key] = {
            "id": key, "title": row["title"], "budget": _integer(row["budget"]), "revenue": _integer(row["revenue"]),
            "vote_count": _integer(row["vote_count"]), "vote_average": _double(row["vote_average"]),
            "popularity": _double(row["popularity"]), "runtime": _double(row["runtime"]),
            "release_date": _date(row["release_date"]), "genres": _literal(row["genres"], True),
            "companies": _literal(row["production_companies"], True),
            "collection": _literal(row["belongs_to_collection"], False),
        }
    return out


def keyed_lists(data_dir, table, column):
    raw = pd.read_parquet(f"{data_dir}/{table}.parquet")
    out = {}
    for row in raw.to_dict("records"):
        if not _is_int(row["id"]) or int(row["id"]) in out:
            continue
        out[int(row["id"])] = _literal(row[column], True)
    return out


def names(items):
    return [e.get("name") if isinstance(e, dict) else None for e in (items or [])]


def top(rows, key, k):
    return sorted(rows, key=key)[:k]


def _desc_none_first(v):
    return (0, 0) if v is None else (1, -v)


def _str_none_last(v):
    return (1, "") if v is None else (0, v)


def top_keywords(m, kw):
    freq = defaultdict(int)
    for mid, items in kw.items():
        if mid in m:
            for n in names(items):
                freq[n] += 1
    rows = [(n, c) for n, c in freq.items()]
    return top(rows, lambda x: (-x[1], _str_none_last(x[0])), 20)


def collection_stats(m):
    groups = defaultdict(list)
    for v in m.values():
        if v["collection"] is not None:
            groups[v["collection"].get("name")].append(v)
    rows = []
    for name, vs in groups.items():
        if len(vs) < 2:
            continue
        votes = [x["vote_average"] for x in vs if x["vote_average"] is not None]
        revs = [x["revenue"] for x in vs if x["revenue"] is not None]
        rows.append((name, len(vs), r(sum(votes) / len(votes), 2) if votes else None, sum(revs) if revs else None))
    return rows


def company_revenue(m):
    groups = defaultdict(list)
    for v in m.values():
        if v["revenue"] is not None and v["revenue"] > 0 and v["companies"] is not None:
            for n in names(v["companies"]):
                groups[n].append(v)
    rows = []
    for name, vs in groups.items():
        if len(vs) < 5:
            continue
        votes = [x["vote_average"] for x in vs if x["vote_average"] is not None]
        total = sum(x["revenue"] for x in vs)
        rows.append((name, len(vs), float((Decimal(total) / len(vs)).quantize(Decimal(1), ROUND_HALF_UP)),
                     r(sum(votes) / len(votes), 2) if votes else None, total))
    return top(rows, lambda x: (-x[4], _str_none_last(x[0])), 15)


def _with_credits(m, credits):
    return {k: v for k, v in m.items() if k in credits}


def high_budget_genres(m, credits):
    counts = defaultdict(int)
    for v in _with_credits(m, credits).values():
        if v["budget"] is not None and v["budget"] > 50_000_000 and v["genres"] is not None:
            for n in names(v["genres"]):
                counts[n] += 1
    rows = [(n, c) for n, c in counts.items() if c >= 5]
    return top(rows, lambda x: (-x[1], _str_none_last(x[0])), 8)


def company_ratings(m, credits):
    groups = defaultdict(list)
    for v in _with_credits(m, credits).values():
        if v["vote_average"] is not None and v["vote_average"] > 0 and v["companies"] is not None:
            for n in names(v["companies"]):
                groups[n].append(v)
    rows = []
    for name, vs in groups.items():
        mean = sum(Decimal(repr(x["vote_average"])) for x in vs) / len(vs)
        if len(vs) < 3 or mean <= 0:
            continue
        revs = [x["revenue"] for x in vs if x["revenue"] is not None]
        avg_rev = float((Decimal(sum(revs)) / len(revs)).quantize(Decimal(1), ROUND_HALF_UP)) if revs else None
        rows.append((name, len(vs), mean, avg_rev))
    best = top(rows, lambda x: (-x[2], _str_none_last(x[0])), 15)
    return [(n, c, float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)), rev) for n, c, mean, rev in best]


def budget_revenue_trend(m, credits):
    groups = defaultdict(list)
    for v in _with_credits(m, credits).values():
        d = v["release_date"]
        if (v["budget"] or 0) > 0 and (v["revenue"] or 0) > 0 and d is not None and 1980 <= d.year <= 2020:
            groups[d.year].append(v)
    rows = []
    for year, vs in groups.items():
        if len(vs) < 5:
            continue
        votes = [x["vote_average"] for x in vs if x["vote_average"] is not None]
        rows.append((year, len(vs),
                     float((Decimal(sum(x["budget"] for x in vs)) / len(vs)).quantize(Decimal(1), ROUND_HALF_UP)),
                     float((Decimal(sum(x["revenue"] for x in vs)) / len(vs)).quantize(Decimal(1), ROUND_HALF_UP)),
                     r(sum(votes) / len(votes), 2) if votes else None))
    return rows


def runtime_by_genre(m, credits):
    rows = []
    for v in _with_credits(m, credits).values():
        if v["runtime"] is not None and 60 <= v["runtime"] <= 240 and (v["vote_count"] or 0) >= 50:
            for n in names(v["genres"]):
                if n in ("Action", "Drama", "Comedy", "Thriller", "Romance"):
                    rows.append((v["id"], v["runtime"], n, v["vote_average"]))
    return rows


def _cast_size(cast):
    return len({n for n in names(cast) if n is not None})


def budget_vs_revenue(m, credits):
    rows = []
    for v in m.values():
        if v["id"] not in credits:
            continue
        b, rev = v["budget"], v["revenue"]
        if b is None or rev is None or not (1_000_000 < b < rev) or (v["vote_count"] or 0) < 100 \
                or v["vote_average"] is None or v["vote_average"] <= 0:
            continue
        size = _cast_size(credits[v["id"]])
        if size < 5:
            continue
        for n in names(v["genres"]):
            rows.append((v["id"], b, rev, v["vote_average"], v["title"], size, n))
    return top(rows, lambda x: (-x[2], x[0], _str_none_last(x[6])), 200)


def genre_timeline(m, credits):
    wanted = {"Action", "Drama", "Comedy", "Thriller", "Romance", "Adventure", "Animation", "Horror"}
    rows = []
    for v in m.values():
        cast = credits.get(v["id"], None) if v["id"] in credits else None
        d = v["release_date"]
        if v["id"] not in credits or not cast or d is None or not (1995 <= d.year <= 2020):
            continue
        if (v["budget"] or 0) <= 1_000_000 or (v["revenue"] or 0) <= 1_000_000 or (v["vote_count"] or 0) < 100:
            continue
        for n in sorted({n for n in names(v["genres"]) if n in wanted}):
            rows.append((v["id"], d.year, n, v["budget"], v["revenue"], v["vote_average"], v["vote_count"],
                         v["popularity"], v["title"], v["runtime"], _cast_size(cast)))
    return rows


def genre_ratings(m):
    groups = defaultdict(list)
    for v in m.values():
        if v["genres"] is not None and (v["vote_count"] or 0) >= 50:
            for n in names(v["genres"]):
                groups[n].append(v["vote_average"])
    rows = []
    for name, votes in groups.items():
        if len(votes) >= 20:
            known = [x for x in votes if x is not None]
            rows.append((name, len(votes), r(sum(known) / len(known), 2) if known else None))
    return rows


def top_actors(m, credits):
    rows = defaultdict(lambda: [0, Decimal(0), set()])
    for v in _with_credits(m, credits).values():
        if v["vote_average"] is None or v["vote_average"] < 7.5 or (v["vote_count"] or 0) < 100:
            continue
        genres = names(v["genres"])
        for actor in names(credits[v["id"]]):
            if actor is None:
                continue
            for g in genres:  # every (cast member, genre) pair is one row
                acc = rows[actor]
                acc[0] += 1
                acc[1] += Decimal(repr(v["vote_average"]))
                if g is not None:
                    acc[2].add(g)
    ranked = [(a, n, total / n, ", ".join(sorted(gs))) for a, (n, total, gs) in rows.items() if n >= 3]
    best = top(ranked, lambda x: (-x[1], -x[2], x[0]), 12)
    return [(a, n, float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)), gs) for a, n, mean, gs in best]


def timeline_frames(timeline_rows):
    frames = defaultdict(list)
    for row in timeline_rows:
        frames[(row[1], row[2])].append(row)
    return [(year, genre, len(rows), tuple(sorted(x[8] for x in rows if x[8] is not None)), sum(x[4] for x in rows))
            for (year, genre), rows in frames.items()]


def share_of_total(genre_rows):
    total = sum(c for _, c in genre_rows)
    return [(g, c, float((Decimal(c) * 100 / total).quantize(Decimal("0.1"), ROUND_HALF_UP))) for g, c in genre_rows]


def grouped_histogram(runtime_rows, bins=20):
    groups = defaultdict(list)
    for _, runtime, genre, _ in runtime_rows:
        if runtime is not None:
            groups[genre].append(runtime)
    out = []
    for genre, values in groups.items():
        lo, hi = min(values), max(values)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        counts = [0] * bins
        for v in values:
            counts[min(int(math.floor((v - lo) / width)) + 1, bins) - 1] += 1
        for k in range(1, bins + 1):
            out.append((genre, k, lo + (k - 1) * width, lo + k * width, counts[k - 1]))
    return out


def break_even(scatter_rows):
    extent = max(max(r[1] for r in scatter_rows), max(r[2] for r in scatter_rows)) if scatter_rows else None
    return [(r[0], r[6], r[1], r[2], extent, (r[2] > r[1]) - (r[2] < r[1])) for r in scatter_rows]
