WITH raw AS (SELECT *, row_number() OVER () AS pos FROM links),
accepted AS (
  SELECT * FROM raw WHERE regexp_full_match(movieid, '[+-]?[0-9]+') AND TRY_CAST(movieid AS BIGINT) IS NOT NULL
    AND coalesce(length(imdbid), 0) <= 10
)
SELECT CAST(movieid AS BIGINT) AS movieid, imdbid,
       CASE WHEN TRY_CAST(tmdbid AS DECIMAL(38,10)) = floor(TRY_CAST(tmdbid AS DECIMAL(38,10)))
            THEN TRY_CAST(TRY_CAST(tmdbid AS DECIMAL(38,10)) AS BIGINT) END AS tmdbid
FROM accepted QUALIFY row_number() OVER (PARTITION BY CAST(movieid AS BIGINT) ORDER BY pos) = 1
