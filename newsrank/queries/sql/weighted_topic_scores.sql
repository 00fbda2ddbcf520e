-- uses: term_hits, term_usage, clean_articles
SELECT new_id, topic,
       sum(if(in_title, 3, 1) * ln((SELECT count(*) FROM clean_articles) / n_articles)) AS score
FROM term_hits JOIN term_usage USING (topic, term)
GROUP BY new_id, topic
