SELECT rating, count(*) AS rating_count,
       CAST((20000 * count(*) + (SELECT count(*) FROM ratings)) // (2 * (SELECT count(*) FROM ratings)) AS DOUBLE) / 100 AS percentage
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
