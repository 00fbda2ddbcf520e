-- uses: rank_links
SELECT nit, new_id, categoria, score1, recomendacion,
       row_number() OVER (PARTITION BY nit ORDER BY recomendacion) AS place
FROM (SELECT DISTINCT ON (nit, categoria) * FROM rank_links ORDER BY recomendacion)
QUALIFY place <= 3
