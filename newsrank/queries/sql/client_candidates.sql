-- uses: clean_articles, article_topics
SELECT nit, new_id, count(*) AS n_copies, news_title, categoria_2
FROM company_news
LEFT JOIN clean_articles USING (new_id)
LEFT JOIN article_topics USING (new_id)
WHERE new_id IS NOT NULL
  AND nit = (SELECT nit FROM company_news WHERE nit IS NOT NULL
             GROUP BY nit ORDER BY count(*) DESC, nit LIMIT 1)
GROUP BY ALL
