-- uses: recommendation_fanout
SELECT nit, new_id, participacion, categoria,
       min(recomendacion) AS first_rank, max(recomendacion) AS last_rank
FROM recommendation_fanout
GROUP BY ALL
