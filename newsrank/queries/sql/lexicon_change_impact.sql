-- uses: categorization, latest_lexicon
SELECT old.categoria AS old_categoria, new.categoria AS new_categoria, count(*) AS n_links,
       count(DISTINCT new_id) AS n_articles, count(DISTINCT nit) AS n_clients
FROM categorization AS old
JOIN (
    WITH topic_lexicon AS (SELECT * FROM latest_lexicon)
    SELECT * FROM ${categorization}) AS new USING (nit, new_id)
GROUP BY ALL
