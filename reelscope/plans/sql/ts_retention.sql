SELECT metric, labels, ts, value FROM samples
WHERE ts > (SELECT max(ts) FROM samples) - INTERVAL 15 DAYS AND ts <= (SELECT max(ts) FROM samples)
