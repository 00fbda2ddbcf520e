-- uses: latest_recrawls
SELECT new_id, fetched_at, categoria_2, n_fetches
FROM latest_recrawls
JOIN (SELECT new_id, count(DISTINCT fetched_at) AS n_fetches FROM news_recrawls GROUP BY new_id)
    USING (new_id)
JOIN (
    WITH news AS (SELECT * EXCLUDE (fetched_at) FROM latest_recrawls)
    SELECT * FROM ${article_topics}) USING (new_id)
