-- uses: lexicon_terms, term_hits
SELECT topic, term, count(*) FILTER (in_title) AS title_hits,
       count(*) FILTER (NOT in_title) AS body_hits, count(DISTINCT new_id) AS n_articles
FROM lexicon_terms LEFT JOIN term_hits USING (topic, term)
GROUP BY topic, term
