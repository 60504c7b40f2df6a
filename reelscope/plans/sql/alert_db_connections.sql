WITH s AS (
  SELECT DISTINCT metric, labels, epoch_us(ts) AS us, value,
         regexp_extract(labels, '[{,]instance="([^"]*)"', 1) AS instance
  FROM samples WHERE isfinite(value) OR isinf(value)
),
b AS (SELECT min(epoch_us(ts)) AS lo, max(epoch_us(ts)) AS hi FROM samples),
grid AS (
  SELECT unnest(range(CAST(ceil(lo / 60000000.0) AS BIGINT) * 60000000,
                      CAST(floor(hi / 60000000.0) AS BIGINT) * 60000000 + 1, 60000000)) AS t FROM b
),
inst AS (
  SELECT s.metric, s.labels, any_value(s.instance) AS instance, g.t, arg_max(s.value, s.us) AS value
  FROM s JOIN grid g ON s.us > g.t - 300000000 AND s.us <= g.t
  WHERE s.metric IN ('pg_stat_database_numbackends', 'pg_settings_max_connections')
  GROUP BY s.metric, s.labels, g.t
),
w AS (
  SELECT instance, t,
         sum(value) FILTER (WHERE metric = 'pg_stat_database_numbackends') AS used,
         sum(value) FILTER (WHERE metric = 'pg_settings_max_connections') AS lim
  FROM inst GROUP BY instance, t
)
SELECT 'db_connections' AS alert, instance, to_timestamp(t / 1000000) AS t, used AS value
FROM w WHERE used IS NOT NULL AND lim IS NOT NULL AND used > 0.9 * lim
