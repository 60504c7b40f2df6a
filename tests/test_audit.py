"""The catalog audit against a count in plain Python."""

from collections import Counter

import pandas as pd
import pytest

import catalog_model as CM
from reelscope.plans.audit import catalog_audit

LIMITS = {"movies_metadata": {"imdb_id": 10, "original_language": 10, "status": 50}, "credits": {}, "keywords": {}, "links": {"imdbid": 10}}
KEYS = {"movies_metadata": "id", "credits": "id", "keywords": "id", "links": "movieid"}
READ = {
    "movies_metadata": {
        "belongs_to_collection": lambda t: CM._literal(t, False), "release_date": CM._date,
        **{c: CM._integer for c in ("budget", "revenue", "vote_count")},
        **{c: CM._double for c in ("popularity", "runtime", "vote_average")},
        **{c: lambda t: CM._literal(t, True) for c in ("genres", "production_companies", "production_countries", "spoken_languages")}},
    "credits": {c: lambda t: CM._literal(t, True) for c in ("cast", "crew")},
    "keywords": {"keywords": lambda t: CM._literal(t, True)}, "links": {"tmdbid": CM._integer}}


def model(folder):
    found, typed, raw_rows = Counter(), {}, {}
    for table, key in KEYS.items():
        rows = pd.read_parquet(f"{folder}/{table}.parquet").astype(object)
        rows = rows.where(rows.notna(), None).to_dict("records")
        raw_rows[table], typed[table] = len(rows), {}
        found.update({(table, "", "rejected"): 0, (table, key, "repeated"): 0, **{(table, c, "unreadable"): 0 for c in READ[table]}})
        for row in rows:
            row = {c: None if v is None else str(v) for c, v in row.items()}
            if not CM._is_int(row[key]) or any(len(row[c] or "") > n for c, n in LIMITS[table].items()):
                found[table, "", "rejected"] += 1
                continue
            found[table, key, "repeated"] += int(row[key]) in typed[table]
            typed[table].setdefault(int(row[key]), row)
            for c, read in READ[table].items():
                found[table, c, "unreadable"] += row[c] not in (None, "") and read(row[c]) is None
    ratings = pd.read_parquet(f"{folder}/ratings.parquet")
    found["ratings", "", "repeated"] = int(ratings.duplicated().sum())
    movies = set(typed["movies_metadata"])
    named = {("credits", "id"): list(typed["credits"]), ("keywords", "id"): list(typed["keywords"]),
             ("links", "tmdbid"): [CM._integer(r["tmdbid"]) for r in typed["links"].values()],
             ("ratings", "movieid"): ratings["movieid"].tolist()}
    for (table, column), ids in named.items():
        ids = [i for i in ids if i is not None]
        found[table, column, "orphan"] = sum(i not in movies for i in ids)
        found[table, column, "uncovered"] = len(movies - set(ids))
    return found, {t: raw_rows[t] - len(typed[t]) for t in typed}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_of_the_catalog(spark, data_root, folder):
    rows = catalog_audit(spark, f"{data_root}/{folder}").collect()
    got = {(r.table, r.column, r.problem): r.rows for r in rows}
    want, lost = model(f"{data_root}/{folder}")
    assert got == dict(want) and len(rows) == len(got)
    for table, n in lost.items():
        assert got[table, "", "rejected"] + got[table, KEYS[table], "repeated"] == n
