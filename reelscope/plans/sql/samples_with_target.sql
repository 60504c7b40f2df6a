WITH tagged AS (
  SELECT s.metric, s.labels, s.ts, s.value, t.job,
         list_filter(regexp_extract_all(s.labels, '[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'),
                     lambda p: NOT starts_with(p, 'job=')) AS pairs
  FROM samples s JOIN targets t ON regexp_extract(s.labels, '[{,]instance="([^"]*)"', 1) = t.instance
  WHERE regexp_matches(s.labels, '[{,]instance="')
)
SELECT metric,
       '{' || array_to_string(list_sort(list_append(pairs, 'job="' || job || '"')), ',') || '}' AS labels,
       ts, value
FROM tagged
