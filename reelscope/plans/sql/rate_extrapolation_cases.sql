WITH listed AS (
  SELECT window_id, epoch_us(ends_at) AS e, range_seconds AS r, unnest(samples) AS x FROM counter_windows
),
inside AS (
  SELECT window_id, e, r, epoch_us(x.ts) AS us, any_value(x.value) AS value FROM listed
  WHERE x.ts IS NOT NULL AND x.value IS NOT NULL AND NOT isnan(x.value)
    AND epoch_us(x.ts) > e - r * 1000000 AND epoch_us(x.ts) <= e
  GROUP BY ALL
),
lagged AS (SELECT *, lag(value) OVER (PARTITION BY window_id ORDER BY us) AS pv FROM inside),
win AS (
  SELECT window_id, e, r, count(*) AS n, min(us) AS t0, max(us) AS t1, arg_min(value, us) AS v0,
         arg_max(value, us) - arg_min(value, us) + sum(CASE WHEN value < pv THEN pv ELSE 0 END) AS delta
  FROM lagged GROUP BY ALL HAVING count(*) >= 2
),
parts AS (
  SELECT *, (t1 - t0) / 1e6 AS span, (t1 - t0) / 1e6 / (n - 1) AS gap,
         (t0 - (e - r * 1000000)) / 1e6 AS head, (e - t1) / 1e6 AS tail FROM win
),
edges AS (
  SELECT * REPLACE (CASE WHEN head >= 1.1 * gap THEN gap / 2 ELSE head END AS head,
                    CASE WHEN tail >= 1.1 * gap THEN gap / 2 ELSE tail END AS tail) FROM parts
)
SELECT w.window_id,
       delta * (span + CASE WHEN delta > 0 AND v0 >= 0 THEN least(head, span * v0 / delta) ELSE head END + tail)
         / (span * r) AS rate
FROM counter_windows w LEFT JOIN edges x ON x.window_id = w.window_id
