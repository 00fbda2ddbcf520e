-- uses: rank_links
WITH rescored AS (
    SELECT 'no_source' AS scenario, *, peso_participacion * peso_categoria + ind_reciente AS score
    FROM rank_links
    UNION ALL
    SELECT 'no_recency', *, peso_participacion * peso_categoria + rank_fiabilidad_fuente
    FROM rank_links
    UNION ALL
    SELECT 'flat_categories', *, peso_participacion + (rank_fiabilidad_fuente + ind_reciente)
    FROM rank_links
), tops AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY scenario, nit
               ORDER BY score DESC NULLS LAST, peso_intra_categoria DESC, new_id) AS place
    FROM rescored
    QUALIFY place <= 3
)
SELECT scenario, nit, count(*) AS n_top, count(*) FILTER (recomendacion <= 3) AS n_kept,
       arg_min(new_id, place) AS first_new_id
FROM tops
GROUP BY scenario, nit
