WITH now AS (SELECT max(ts) AS now FROM samples),
tagged AS (SELECT *, regexp_extract(labels, '[{,]instance="([^"]*)"', 1) AS instance FROM samples),
last AS (SELECT instance, max(ts) AS last_sample FROM tagged WHERE metric <> 'up' GROUP BY instance),
up AS (
  SELECT instance, arg_max(value, ts) AS v FROM tagged, now
  WHERE metric = 'up' AND (isfinite(value) OR isinf(value)) AND ts > now.now - INTERVAL 300 SECONDS AND ts <= now.now
  GROUP BY instance
)
SELECT t.job, t.instance, l.last_sample, coalesce(u.v = 1, false) AS is_up
FROM targets t LEFT JOIN last l ON l.instance = t.instance LEFT JOIN up u ON u.instance = t.instance
