SELECT userid, count(*) AS ratings_given, CAST(round(CAST(avg(rating) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating_given,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY userid ORDER BY ratings_given DESC, userid LIMIT 20
