WITH s AS (
  SELECT DISTINCT metric, labels, epoch_us(ts) AS us, value
  FROM samples WHERE isfinite(value) OR isinf(value)
),
b AS (SELECT min(epoch_us(ts)) AS lo, max(epoch_us(ts)) AS hi FROM samples),
grid AS (
  SELECT unnest(range(CAST(ceil(lo / 60000000.0) AS BIGINT) * 60000000,
                      CAST(ceil(hi / 60000000.0) AS BIGINT) * 60000000 + 240000000 + 1, 60000000)) AS t FROM b
)
SELECT s.metric, s.labels, to_timestamp(g.t / 1000000) AS t, avg(s.value) AS mean, min(s.value) AS min,
       max(s.value) AS max, count(*) AS count
FROM s JOIN grid g ON s.us > g.t - 300000000 AND s.us <= g.t
GROUP BY s.metric, s.labels, g.t
