-- uses: mention_counts, clean_articles
-- The links whose article names the company.
SELECT nit, new_id, fuente, news_date
FROM mention_counts JOIN clean_articles USING (new_id)
WHERE count_name_tittle + count_name_text > 0
