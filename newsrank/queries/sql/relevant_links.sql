-- uses: classify_links, clean_articles
-- The classified links that are not discarded, with their article's date.
SELECT classify_links.*, news_date
FROM classify_links JOIN clean_articles USING (new_id)
WHERE categoria_2_f <> 'Descartable'
