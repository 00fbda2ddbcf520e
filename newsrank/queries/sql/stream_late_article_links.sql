SELECT nit, new_id, min(fetched_at) AS first_fetched_at
FROM company_news JOIN news_recrawls USING (new_id) ANTI JOIN news USING (new_id)
WHERE nit IS NOT NULL
GROUP BY nit, new_id
