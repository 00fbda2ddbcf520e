-- uses: relevant_links, rank_links, valid_links
SELECT 'equipo_demo' AS nombre_equipo, nit, new_id, participacion, categoria,
       row_number() OVER (
           PARTITION BY nit
           ORDER BY score1 DESC NULLS LAST, percentile DESC, new_id) AS recomendacion
FROM (
    SELECT nit, new_id,
           coalesce(CASE categoria_2_f
               WHEN 'Macroeconomia' THEN percent_rank() OVER (ORDER BY ind_macroeconomico)
               WHEN 'Sostenibilidad' THEN percent_rank() OVER (ORDER BY ind_sostenibilidad)
               WHEN 'Innovacion' THEN percent_rank() OVER (ORDER BY ind_innovacion)
               WHEN 'Regulaciones' THEN percent_rank() OVER (ORDER BY ind_regulaciones)
               WHEN 'Alianzas' THEN percent_rank() OVER (ORDER BY ind_alianzas)
               WHEN 'Reputacion' THEN percent_rank() OVER (ORDER BY ind_reputacion)
           END, 0) AS percentile
    FROM relevant_links JOIN (SELECT new_id FROM valid_links) AS copies USING (new_id))
JOIN rank_links USING (nit, new_id)
