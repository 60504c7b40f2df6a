SELECT id AS raw_id,
       CASE WHEN NOT coalesce(regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL, false) THEN 'bad_id'
            WHEN length(imdb_id) > 10 THEN 'long_imdb_id'
            WHEN length(original_language) > 10 THEN 'long_language'
            WHEN length(status) > 50 THEN 'long_status' END AS reason
FROM movies_metadata
WHERE NOT coalesce(regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL, false)
   OR length(imdb_id) > 10 OR length(original_language) > 10 OR length(status) > 50
