"""Person pages against a direct computation over the typed tables."""

from collections import Counter, defaultdict

import pytest

from reelscope.plans import people
from reelscope.plans.loading import typed_from_raw
from reelscope.schemas import CREDITS
from reelscope.sources.raw import table_path


def model(movies, credits):
    films = {m.id: m for m in movies}
    cast, crew, names, jobs = (defaultdict(set), defaultdict(set), defaultdict(Counter), defaultdict(set))
    for row in credits:
        for role, found in ((row.cast, cast), (row.crew, crew)):
            for e in role or []:
                if row.id in films and e is not None and e.id is not None:
                    found[e.id].add(row.id)
                    names[e.id].update([e.name] if e.name is not None else [])
                    jobs[e.id] |= {e.job} - {None} if found is crew else set()
    on = {p: cast[p] | crew[p] for p in set(cast) | set(crew)}
    beside = defaultdict(set)
    for p, ids in on.items():
        for m in ids:
            beside[m].add(p)
    pages = set()
    for p, ids in on.items():
        shared = Counter(q for m in ids for q in beside[m] if q != p)
        other, n = min(shared.items(), key=lambda c: (-c[1], c[0]), default=(None, 0))
        years = [films[m].release_date.year for m in ids if films[m].release_date]
        votes = {m: -1 if films[m].vote_count is None else films[m].vote_count for m in ids}
        pages.add((p, min(names[p], key=lambda s: (-names[p][s], s), default=None), len(cast[p]), len(crew[p]),
                   tuple(sorted(jobs[p])), min(years, default=None), max(years, default=None),
                   films[min(ids, key=lambda m: (-votes[m], m))].title, other, n))
    return pages


def check(movies, credits, work):
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in people.person_pages_of(movies, credits, work).collect()]
    want = model(movies.collect(), credits.collect())
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_pages_of_the_catalog(spark, data_root, tmp_path, folder):
    movies, credits = (typed_from_raw(spark, table_path(f"{data_root}/{folder}", t), t) for t in ("movies_metadata", "credits"))
    check(movies, credits, str(tmp_path))


def test_pages_of_odd_credits(spark, tmp_path):
    def cast(*people):
        return [(None, None, None, None, i, n, None, None) for i, n in people]

    def crew(*people):
        return [(None, None, None, i, j, n, None) for i, n, j in people]

    credits = spark.createDataFrame([
        (1, cast((1, "Ann"), (1, "Ann"), (2, "Bo"), (None, "Nobody")), crew((1, "Anna", "Writer"), (3, None, None))),
        (2, cast((2, "Bo"), (1, "Anna"), (5, "Eve"), (6, "Flo")), None),
        (3, None, crew((5, "Eve", "Editor"), (6, "Flo", "Editor"), (5, "Eve", "Actor"), (2, "Bob", ""))),
        (4, cast((7, "Alone")), []), (5, [], None), (9, cast((1, "No such movie"), (8, "Gone")), None)], CREDITS)
    movies = spark.createDataFrame(
        [(1, "One", None, None), (2, "Two", 5, "2001-02-03"), (3, None, 5, "1999-01-01"), (4, "Four", None, None), (5, "Five", 1, None)],
        "id bigint, title string, vote_count int, release_date string").withColumn("release_date", people.F.to_date("release_date"))
    check(movies, credits, str(tmp_path / "odd"))
    check(movies, credits.limit(0), str(tmp_path / "empty"))
