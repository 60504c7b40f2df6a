SELECT DISTINCT regexp_extract(labels, '[{,]instance="([^"]*)"', 1) AS value
FROM samples WHERE metric = 'node_load1' AND regexp_matches(labels, '[{,]instance="')
