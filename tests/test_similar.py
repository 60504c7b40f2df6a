"""Similar movies against a comparison of all pairs."""

import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelscope.plans import similar
from reelscope.plans.loading import typed_from_raw
from reelscope.sources.raw import table_path


def model(traits, n_movies, k=10):
    """Best ``k`` per movie, comparing each with all others."""
    of, n = defaultdict(set), Counter((kind, t) for _, kind, t in traits)
    for i, kind, t in traits:
        of[i].add((kind, t))
    w = {t: math.log(n_movies / c) ** 2 for t, c in n.items()}
    total = {i: math.fsum(w[t] for t in ts) for i, ts in of.items()}
    best = {}
    for a in of:
        ranked = []
        for b in of:
            common = math.fsum(w[t] for t in of[a] & of[b])
            if a != b and common > 0:
                likeness = Decimal(repr(common / math.sqrt(total[a] * total[b])))
                ranked.append((-float(likeness.quantize(Decimal("0.000001"), ROUND_HALF_UP)), b))
        for rank, (s, b) in enumerate(sorted(r for r in ranked if r[0] < 0)[:k], start=1):
            best[a, rank] = (b, -s)
    return best


def check(rows, want):
    got = {(r.id, r["rank"]): (r.similar_id, r.similarity) for r in rows}
    assert len(rows) == len(got) and got == want


@pytest.mark.parametrize("common", [0.0, 0.1, 1.0])
def test_best_of_many_ties(spark, tmp_path, common):
    # Few traits, so that many movies are equal or differ only in common ones.
    pick = random.Random(4)
    traits = {(i, "genres", int(pick.paretovariate(0.8)) % 9) for i in range(150) for _ in range(pick.randint(1, 3))}
    traits |= {(i, "cast", pick.randint(1, 40)) for i in range(0, 150, 4)} | {(i, "crew", 1) for i in range(151)}
    df = spark.createDataFrame(sorted(traits), "id bigint, kind string, trait bigint")
    check(similar.most_similar(df, 151, str(tmp_path), 3, common).collect(), model(traits, 151, 3))


def test_blocks_of_movies_find_the_same(spark, tmp_path, monkeypatch):
    # Every movie has its best partners in other blocks than its own, too.
    monkeypatch.setattr(similar, "MOVIES_A_BLOCK", 30)
    monkeypatch.setattr(similar, "OTHERS_A_BLOCK", 50)
    pick = random.Random(7)
    traits = {(i, kind, pick.randint(1, most)) for i in range(160) for kind, most in (("genres", 3), ("keywords", 12), ("cast", 60))}
    df = spark.createDataFrame(sorted(traits), "id bigint, kind string, trait bigint")
    check(similar.most_similar(df, 160, str(tmp_path), 4).collect(), model(traits, 160, 4))


def test_similar_movies_of_the_catalog(spark, data_root):
    folder = f"{data_root}/sf0.01"
    movies, credits, keywords = (
        {r.id: r for r in typed_from_raw(spark, table_path(folder, t), t).collect()} for t in ("movies_metadata", "credits", "keywords"))
    traits = set()
    for i, m in movies.items():
        lists = {"collection": [m.belongs_to_collection], "genres": m.genres, "companies": m.production_companies,
                 "keywords": keywords[i].keywords if i in keywords else [], "cast": credits[i].cast if i in credits else [],
                 "crew": credits[i].crew if i in credits else []}
        traits |= {(i, kind, e.id) for kind, found in lists.items() for e in found or [] if e is not None and e.id is not None}
    got = similar.similar_movies(spark, folder).collect()
    check(got, model(traits, len(movies)))
    assert all(r.similar_title == movies[r.similar_id].title for r in got)


def test_no_movies(spark, tmp_path):
    none = spark.createDataFrame([], "id bigint, kind string, trait bigint")
    assert similar.most_similar(none, 0, str(tmp_path)).count() == 0
