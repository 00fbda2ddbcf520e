-- uses: lexicon_terms
-- DuckDB's expressions cannot look behind or ahead. So terms and texts get a mark wherever a hit
-- may begin, chr(1), and wherever one may end, chr(2). `terms` lacks the ending and its mark.
SELECT topic,
       '(?:' || coalesce(string_agg(regexp_escape(marked), '|' ORDER BY position), chr(3)) || ')'
           AS terms
FROM (SELECT topic FROM topic_lexicon)
LEFT JOIN (
    SELECT topic, position,
           chr(1) || regexp_replace(lower(term), '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g')
               AS marked
    FROM lexicon_terms) USING (topic)
GROUP BY topic
