-- uses: link_signals, categories
SELECT *,
       row_number() OVER (
           PARTITION BY nit
           ORDER BY score1 DESC NULLS LAST, peso_intra_categoria DESC, new_id) AS recomendacion
FROM (
    SELECT link_signals.*,
           if(participacion = 'Cliente', 2, 1)::DOUBLE AS peso_participacion,
           coalesce(weight, 0.5) AS peso_categoria,
           coalesce([rank_ind_sostenibilidad, rank_ind_macroeconomico, rank_ind_innovacion,
                     rank_ind_regulaciones, rank_ind_alianzas, rank_ind_reputacion][tie_order], 0)
               AS peso_intra_categoria,
           peso_participacion * peso_categoria + (rank_fiabilidad_fuente + ind_reciente) AS score1
    FROM link_signals LEFT JOIN categories ON label = categoria)
