"""Nested-column catalog queries against the plain-Python model."""

import pytest

import catalog_model as CM
from compare import diff, rows_of
from reelscope.plans import catalog_jobs as J


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def model(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    m = CM.movies(data_dir)
    return data_dir, m, CM.keyed_lists(data_dir, "credits", "cast"), CM.keyed_lists(data_dir, "keywords", "keywords")


def _model_rows(rows):
    return [tuple(None if v is None else float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
                  for v in row) for row in rows]


CASES = {
    "top_keywords": lambda m, c, k: CM.top_keywords(m, k),
    "collection_stats": lambda m, c, k: CM.collection_stats(m),
    "company_revenue": lambda m, c, k: CM.company_revenue(m),
    "high_budget_genres": lambda m, c, k: CM.high_budget_genres(m, c),
    "company_ratings": lambda m, c, k: CM.company_ratings(m, c),
    "budget_revenue_trend": lambda m, c, k: CM.budget_revenue_trend(m, c),
    "runtime_by_genre": lambda m, c, k: CM.runtime_by_genre(m, c),
    "budget_vs_revenue": lambda m, c, k: CM.budget_vs_revenue(m, c),
    "genre_timeline": lambda m, c, k: CM.genre_timeline(m, c),
    "genre_ratings": lambda m, c, k: CM.genre_ratings(m),
    "top_actors": lambda m, c, k: CM.top_actors(m, c),
    "timeline_frames": lambda m, c, k: CM.timeline_frames(CM.genre_timeline(m, c)),
    "share_of_total": lambda m, c, k: CM.share_of_total(CM.high_budget_genres(m, c)),
    "grouped_histogram": lambda m, c, k: CM.grouped_histogram(CM.runtime_by_genre(m, c)),
    "break_even": lambda m, c, k: CM.break_even(CM.budget_vs_revenue(m, c)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_model(spark, model, name):
    data_dir, m, credits, keywords = model
    want = _model_rows(CASES[name](m, credits, keywords))
    got = rows_of(getattr(J, name)(spark, data_dir).toPandas())
    assert diff(got, want) is None, name
