-- uses: rank_links
SELECT nit, nombre, new_id, fuente, news_title, participacion, categoria, rank_fiabilidad_fuente,
       ind_reciente, peso_participacion, peso_categoria, score1, peso_intra_categoria, recomendacion
FROM rank_links
WHERE recomendacion <= 3
ORDER BY nit, recomendacion
LIMIT 300
