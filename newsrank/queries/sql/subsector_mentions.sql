-- uses: trade_names, company_rows, marked_articles
-- The marks are those of topic_patterns. A trade name has only letters, digits and single spaces.
WITH lexicon AS MATERIALIZED (
    SELECT subsec,
           chr(1) || '(?:' || string_agg(replace(trade_name, ' ', chr(2) || ' ' || chr(1)), '|'
                                         ORDER BY length(trade_name) DESC) || ')' || chr(2) AS names
    FROM trade_names JOIN company_rows USING (nit)
    WHERE subsec <> '' AND trade_name IS NOT NULL
    GROUP BY subsec
), corpus AS MATERIALIZED (
    -- DuckDB compiles a pattern anew for every row, so all texts go into one, each after a chr(4).
    SELECT list(new_id ORDER BY new_id) AS ids,
           translate(string_agg(chr(4) || title || chr(4) || body, '' ORDER BY new_id),
                     'áéíóúü', 'aeiouu') AS texts
    FROM marked_articles
), found AS MATERIALIZED (
    SELECT subsec, regexp_extract_all(texts, chr(4) || '|' || names) AS hits FROM lexicon, corpus
), placed AS (
    SELECT subsec, hit,
           count(*) FILTER (hit = chr(4)) OVER (PARTITION BY subsec ORDER BY place) AS text_no
    FROM (SELECT subsec, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM found)
)
SELECT ids[(text_no + 1) // 2] AS new_id, subsec,
       count(*) FILTER (text_no % 2 = 1) AS count_tittle,
       count(*) FILTER (text_no % 2 = 0) AS count_text,
       count(DISTINCT hit) AS n_names
FROM placed, corpus
WHERE hit <> chr(4)
GROUP BY new_id, subsec
