WITH coin AS (
  SELECT DISTINCT exporter, polled_at AS ts, unnest(from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","current_price":"VARCHAR"}]')) AS c
  FROM coin_polls
  WHERE status = 200 AND trim(body) LIKE '[%' AND trim(body) LIKE '%]' AND json_valid(body)
),
prices AS (
  SELECT exporter, ts, c.id AS coin, coalesce(c.symbol, '') AS symbol, TRY_CAST(c.current_price AS DOUBLE) AS value FROM coin
  WHERE isfinite(TRY_CAST(c.current_price AS DOUBLE))
),
dealt AS (
  SELECT *, epoch_us(ts) - epoch_us(ts) % (CAST(seconds AS BIGINT) * 1000000) AS start
  FROM prices, (VALUES (300), (3600), (86400)) AS lengths(seconds)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exporter, coin, symbol, seconds, start ORDER BY ts, value) AS first,
         row_number() OVER (PARTITION BY exporter, coin, symbol, seconds, start ORDER BY ts DESC, value) AS last
  FROM dealt
)
SELECT exporter, coin, symbol, seconds, make_timestamp(start) AS starts_at, max(CASE WHEN first = 1 THEN value END) AS open,
       max(value) AS high, min(value) AS low, max(CASE WHEN last = 1 THEN value END) AS close, count(DISTINCT ts) AS prices
FROM ranked GROUP BY exporter, coin, symbol, seconds, start
