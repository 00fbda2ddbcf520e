-- uses: classify_links
SELECT 'equipo_demo' AS nombre_equipo, nit, new_id,
       categoria_1 AS participacion, categoria_2_f AS categoria
FROM classify_links
