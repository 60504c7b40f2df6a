"""Market poll mapping on odd responses."""

import datetime

from reelscope.operators import market as M
from reelscope.schemas import COIN_POLLS

TS = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc)

# Responses made up for the test: a mixed array, an array of numbers, a truncated
# body, a rate-limit error object, a timeout and a copy of the first poll.
POLLS = [
    (1, "e", TS, "markets", 200, 0.5, '[{"id": "aurelion", "symbol": "aur", "current_price": 5}, 3, "x"]'),
    (2, "e", TS + datetime.timedelta(seconds=20), "markets", 200, 0.4, "[1, 2]"),
    (3, "e", TS + datetime.timedelta(seconds=40), "markets", 200, 0.3, '[{"id": "aurelion", "current_price": 1'),
    (4, "e", TS + datetime.timedelta(seconds=60), "markets", 429, 0.2, '{"error": "rate limited"}'),
    (5, "e", TS + datetime.timedelta(seconds=80), "markets", None, None, None),
    (1, "e", TS, "markets", 200, 0.5, '[{"id": "aurelion", "symbol": "aur", "current_price": 5}, 3, "x"]'),
]


def test_samples_of_odd_polls(spark):
    rows = M.samples(spark.createDataFrame(POLLS, COIN_POLLS)).collect()
    first = min(r.ts for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.metric, []).append((int((r.ts - first).total_seconds()), r.value))
    assert sorted(by["custom_exporter_up"]) == [(0, 1.0), (20, 1.0), (40, 0.0), (60, 0.0), (80, 0.0)]
    assert sorted(by["custom_exporter_coins_scraped_total"]) == [(0, 3.0), (20, 2.0), (40, 0.0), (60, 0.0), (80, 0.0)]
    assert sorted(by["custom_exporter_request_duration_seconds"]) == [(0, 0.5), (20, 0.4), (40, 0.3), (60, 0.2)]
    assert by["external_coin_price_usd"] == [(0, 5.0)]
    assert {m for m in by if m.startswith("external_coin_")} == {"external_coin_price_usd"}


def test_snapshot_positions_count_every_element(spark):
    rows = M.snapshots(spark.createDataFrame(POLLS, COIN_POLLS)).collect()
    assert [(r.poll_id, r.position, r.id, r.current_price) for r in rows] == [(1, 1, "aurelion", 5.0)]
