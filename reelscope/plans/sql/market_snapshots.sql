WITH p AS (SELECT DISTINCT * FROM coin_polls),
parsed AS (
  SELECT poll_id, exporter, polled_at,
         from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","current_price":"VARCHAR","market_cap":"VARCHAR","market_cap_rank":"VARCHAR","total_volume":"VARCHAR","last_updated":"VARCHAR"}]') AS coins
  FROM p
  WHERE status = 200 AND trim(body) LIKE '[%' AND trim(body) LIKE '%]' AND json_valid(body)
),
numbered AS (
  SELECT poll_id, exporter, polled_at, unnest(coins) AS c, unnest(range(1, len(coins) + 1)) AS position FROM parsed
)
SELECT poll_id, exporter, polled_at, CAST(position AS INTEGER) AS position, c.id AS id, c.symbol AS symbol,
       TRY_CAST(c.current_price AS DOUBLE) AS current_price, TRY_CAST(c.market_cap AS DOUBLE) AS market_cap,
       TRY_CAST(c.market_cap_rank AS DOUBLE) AS market_cap_rank, TRY_CAST(c.total_volume AS DOUBLE) AS total_volume,
       c.last_updated AS last_updated
FROM numbered
WHERE c.id IN ('aurelion', 'borealis', 'cinderbit', 'duskcoin', 'emberlite')
