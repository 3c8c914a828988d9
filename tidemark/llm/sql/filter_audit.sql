-- What five filters remove from each language, in all orders (see filter_audit.py).
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
fails AS (
    SELECT d.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           [CASE WHEN len(words) < 100 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
            CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' END,
            CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
            CASE WHEN d.doc_id > min(d.doc_id) OVER (PARTITION BY text) THEN 'E' END] AS failed
    FROM docs d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (SELECT o, unnest(range(1, 6)) AS step FROM orders),
judged AS (
    SELECT part, o, step, good, toxic, list_contains(failed, o[step]) AS own,
           len(list_filter(o[1:step - 1], lambda f: list_contains(failed, f))) > 0 AS earlier,
           len(list_filter(failed, lambda f: f IS NOT NULL)) AS n_failed
    FROM fails, steps
),
counted AS (
    SELECT part, array_to_string(o, '') AS filter_order, CAST(step AS INT) AS step, o[step] AS letter,
           count(*) FILTER (WHERE NOT own AND NOT earlier) AS kept,
           count(*) FILTER (WHERE own AND NOT earlier) AS removed,
           count(*) FILTER (WHERE own AND earlier) AS redundant,
           count(*) FILTER (WHERE own AND n_failed = 1) AS unique_fails,
           count(*) FILTER (WHERE own AND NOT earlier AND good) AS good_lost,
           count(*) FILTER (WHERE own AND NOT earlier AND toxic) AS toxic_lost
    FROM judged GROUP BY part, o, step
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
