-- uses: rank_links
SELECT nit, recomendacion, nullif(nombre, '') AS nombre, nullif(new_id, '') AS new_id,
       nullif(news_url_absolute, '') AS news_url_absolute, nullif(news_title, '') AS news_title,
       categoria, score1
FROM rank_links
WHERE recomendacion <= 3
