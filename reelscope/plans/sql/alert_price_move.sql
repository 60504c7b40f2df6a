WITH p AS (SELECT DISTINCT * FROM coin_polls),
parsed AS (
  SELECT exporter, polled_at AS ts, endpoint, status, duration_seconds,
         CASE WHEN status = 200 AND trim(body) LIKE '[%' AND trim(body) LIKE '%]' AND json_valid(body)
              THEN from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","current_price":"VARCHAR","market_cap":"VARCHAR","market_cap_rank":"VARCHAR","total_volume":"VARCHAR","high_24h":"VARCHAR","low_24h":"VARCHAR","price_change_percentage_24h":"VARCHAR","price_change_percentage_7d_in_currency":"VARCHAR","price_change_percentage_7d":"VARCHAR","circulating_supply":"VARCHAR","total_supply":"VARCHAR","ath":"VARCHAR","ath_change_percentage":"VARCHAR","last_updated":"VARCHAR"}]') END AS coins
  FROM p
),
coin AS (
  SELECT exporter, ts, unnest(coins) AS c FROM parsed WHERE coins IS NOT NULL
),
num AS (
  SELECT exporter, ts, c.id AS coin, coalesce(c.symbol, '') AS symbol,
         TRY_CAST(c.current_price AS DOUBLE) AS price, TRY_CAST(c.market_cap AS DOUBLE) AS cap,
         TRY_CAST(c.total_volume AS DOUBLE) AS volume, TRY_CAST(c.market_cap_rank AS DOUBLE) AS rank,
         TRY_CAST(c.high_24h AS DOUBLE) AS high, TRY_CAST(c.low_24h AS DOUBLE) AS low,
         TRY_CAST(c.price_change_percentage_24h AS DOUBLE) AS ch24,
         TRY_CAST(c.price_change_percentage_7d_in_currency AS DOUBLE) AS ch7c,
         TRY_CAST(c.price_change_percentage_7d AS DOUBLE) AS ch7,
         TRY_CAST(c.circulating_supply AS DOUBLE) AS circ, TRY_CAST(c.total_supply AS DOUBLE) AS supply,
         TRY_CAST(c.ath AS DOUBLE) AS ath, TRY_CAST(c.ath_change_percentage AS DOUBLE) AS athch,
         floor(epoch(TRY_CAST(c.last_updated AS TIMESTAMPTZ))) AS updated
  FROM coin
),
coin_samples AS (
  SELECT 'external_coin_' || m.name AS metric, exporter, coin, symbol, CAST(NULL AS VARCHAR) AS endpoint, ts, m.value
  FROM num, LATERAL (VALUES
    ('price_usd', price), ('price_change_24h_percent', ch24),
    ('price_change_7d_percent', CASE WHEN ch7c IS NULL OR ch7c = 0 THEN ch7 ELSE ch7c END),
    ('market_cap_usd', cap), ('total_volume_usd', volume), ('circulating_supply', circ), ('total_supply', supply),
    ('market_cap_rank', rank), ('high_24h_usd', high), ('low_24h_usd', low), ('ath_usd', ath),
    ('ath_change_percent', athch),
    ('price_to_market_cap_ratio', CASE WHEN cap <> 0 THEN price / cap END),
    ('volume_to_market_cap_ratio', CASE WHEN cap <> 0 THEN volume / cap END),
    ('last_updated_timestamp', CAST(updated AS DOUBLE))
  ) AS m(name, value)
  WHERE m.value IS NOT NULL
),
health AS (
  SELECT 'custom_exporter_up' AS metric, exporter, NULL AS coin, NULL AS symbol, NULL AS endpoint, ts,
         CASE WHEN coins IS NOT NULL THEN 1.0 ELSE 0.0 END AS value FROM parsed
  UNION ALL
  SELECT 'custom_exporter_request_duration_seconds', exporter, NULL, NULL, endpoint, ts, duration_seconds
  FROM parsed WHERE status IS NOT NULL AND duration_seconds IS NOT NULL
  UNION ALL
  SELECT 'custom_exporter_coins_scraped_total', exporter, NULL, NULL, NULL, ts,
         CAST(CASE WHEN coins IS NOT NULL THEN len(coins) ELSE 0 END AS DOUBLE) FROM parsed
),
market AS (
  SELECT metric, exporter, coin, symbol, endpoint, ts, value FROM coin_samples
  UNION ALL
  SELECT metric, exporter, coin, symbol, endpoint, ts, value FROM health
),
b AS (SELECT min(epoch_us(polled_at)) AS lo, max(epoch_us(polled_at)) AS hi FROM coin_polls),
grid AS (
  SELECT unnest(range(CAST(ceil(lo / 60000000.0) AS BIGINT) * 60000000,
                      CAST(floor(hi / 60000000.0) AS BIGINT) * 60000000 + 1, 60000000)) AS t FROM b
),
s AS (
  SELECT DISTINCT metric, exporter, coin, symbol, epoch_us(ts) AS us, value FROM market
  WHERE isfinite(value) OR isinf(value)
),
inst AS (
  SELECT s.exporter, s.coin, s.symbol, g.t, arg_max(s.value, s.us) AS value
  FROM s JOIN grid g ON s.us > g.t - 300000000 AND s.us <= g.t
  WHERE s.metric = 'external_coin_price_usd' 
  GROUP BY s.exporter, s.coin, s.symbol, g.t
)
SELECT 'price_move' AS alert, p.exporter, p.coin, p.symbol, to_timestamp(p.t / 1000000) AS t,
       100 * (p.value - q.value) / q.value AS value
FROM inst p JOIN inst q
  ON p.exporter = q.exporter AND p.coin IS NOT DISTINCT FROM q.coin AND p.symbol = q.symbol AND q.t = p.t - 3600000000
WHERE q.value > 0 AND abs(p.value - q.value) > 0.1 * q.value
