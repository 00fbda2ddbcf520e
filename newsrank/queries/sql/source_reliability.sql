-- uses: valid_links, clean_articles
SELECT fuente, count(*) AS cnt_noticias,
       percent_rank() OVER (ORDER BY count(*)) AS rank_fiabilidad_fuente
FROM valid_links JOIN clean_articles USING (new_id)
WHERE fuente IS NOT NULL
GROUP BY fuente
