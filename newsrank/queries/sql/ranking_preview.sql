-- uses: rank_links
SELECT nit, nombre, new_id, fuente, news_title, participacion, categoria, score1,
       peso_intra_categoria, recomendacion
FROM rank_links
ORDER BY nit, recomendacion
LIMIT 300
