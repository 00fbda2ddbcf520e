-- uses: rank_links
SELECT 'equipo_demo' AS nombre_equipo, nit, new_id, participacion, categoria, recomendacion
FROM rank_links
