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
movies AS (SELECT CAST(id AS BIGINT) AS id, title FROM first_rows),
links AS (SELECT movieid, CAST(TRY_CAST(tmdbid AS DOUBLE) AS BIGINT) AS id FROM rating_links
          WHERE coalesce(length(imdbid), 0) <= 10),
linked AS (SELECT l.id, r.movieid, r.rating FROM ratings r JOIN links l ON l.movieid = r.movieid),
by_link AS (
  SELECT id, count(*) AS n, avg(rating) AS mean, count(*) FILTER (movieid <> id) AS missed FROM linked GROUP BY id
),
direct AS (SELECT movieid AS id, count(*) AS n FROM ratings GROUP BY movieid)
SELECT m.id, m.title, coalesce(b.n, 0) AS linked_ratings,
       CAST(round(CAST(b.mean AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_user_rating,
       coalesce(d.n, 0) AS direct_ratings, coalesce(b.missed, 0) AS missed_ratings
FROM movies m LEFT JOIN by_link b ON b.id = m.id LEFT JOIN direct d ON d.id = m.id
WHERE b.n > 0 OR d.n > 0
