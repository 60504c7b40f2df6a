WITH raw AS (SELECT *, row_number() OVER () AS pos FROM movies_metadata),
accepted AS (
  SELECT * FROM raw
  WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
    AND coalesce(length(imdb_id), 0) <= 10 AND coalesce(length(original_language), 0) <= 10
    AND coalesce(length(status), 0) <= 50
),
first_rows AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY pos) = 1
),
movies AS (
  SELECT CAST(id AS BIGINT) AS id, title, original_language,
         CASE WHEN TRY_CAST(budget AS DECIMAL(38,10)) = floor(TRY_CAST(budget AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(budget AS DECIMAL(38,10)) AS BIGINT) END AS budget,
         CASE WHEN TRY_CAST(revenue AS DECIMAL(38,10)) = floor(TRY_CAST(revenue AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(revenue AS DECIMAL(38,10)) AS BIGINT) END AS revenue,
         CASE WHEN TRY_CAST(vote_count AS DECIMAL(38,10)) = floor(TRY_CAST(vote_count AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(vote_count AS DECIMAL(38,10)) AS INTEGER) END AS vote_count,
         CASE WHEN isfinite(TRY_CAST(popularity AS DOUBLE)) THEN TRY_CAST(popularity AS DOUBLE) END AS popularity,
         CASE WHEN isfinite(TRY_CAST(runtime AS DOUBLE)) THEN TRY_CAST(runtime AS DOUBLE) END AS runtime,
         CASE WHEN isfinite(TRY_CAST(vote_average AS DOUBLE)) THEN TRY_CAST(vote_average AS DOUBLE) END AS vote_average,
         CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date
  FROM first_rows
)
SELECT original_language, count(*) AS movie_count, CAST(round(CAST(avg(vote_average) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating,
       CAST(round(CAST(avg(CAST(revenue AS DECIMAL(38,0))) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_revenue, CAST(sum(revenue) AS DECIMAL(38,0)) AS total_revenue
FROM movies WHERE original_language IS NOT NULL AND revenue > 0
GROUP BY 1 HAVING count(*) >= 10 ORDER BY total_revenue DESC, original_language LIMIT 15
