-- The distinct links between a known company and a known article.
SELECT DISTINCT nit, new_id
FROM company_news
WHERE nit IN (SELECT nit FROM companies) AND new_id IN (SELECT new_id FROM news)
