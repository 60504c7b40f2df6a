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
lagged AS (
  SELECT metric, labels, instance, us, value,
         lag(us) OVER (PARTITION BY metric, labels ORDER BY us) AS pus,
         lag(value) OVER (PARTITION BY metric, labels ORDER BY us) AS pv
  FROM s WHERE metric = 'node_cpu_seconds_total' AND labels LIKE '%mode="idle"%'
),
win AS (
  SELECT l.metric, l.labels, any_value(l.instance) AS instance, g.t, count(*) AS n,
         min(l.us) AS t0, max(l.us) AS t1, arg_min(l.value, l.us) AS v0, arg_max(l.value, l.us) AS v1,
         sum(CASE WHEN l.pus > g.t - 60000000 AND l.value < l.pv THEN l.pv ELSE 0 END) AS r
  FROM lagged l JOIN grid g ON l.us > g.t - 60000000 AND l.us <= g.t
  GROUP BY l.metric, l.labels, g.t
  HAVING count(*) >= 2
),
parts AS (
  SELECT *, v1 - v0 + r AS delta, (t1 - t0) / 1e6 AS span, (t1 - t0) / 1e6 / (n - 1) AS gap,
         (t0 - (t - 60000000)) / 1e6 AS head0, (t - t1) / 1e6 AS tail0
  FROM win
),
edges AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM parts
),
rates AS (
  SELECT metric, labels, instance, t,
         delta * (span + CASE WHEN delta > 0 AND v0 >= 0 THEN least(head1, span * v0 / delta) ELSE head1 END + tail)
           / (span * 60) AS value
  FROM edges WHERE span > 0
),
cpu AS (SELECT instance, t, 100 - 100 * avg(value) AS value FROM rates GROUP BY instance, t)
SELECT 'high_cpu' AS alert, instance, to_timestamp(t / 1000000) AS t, value FROM cpu WHERE value > 80
