-- uses: rank_links, verdicts
SELECT nit, count(*) AS n_rated, sum(useful)::BIGINT AS n_useful,
       avg(useful) FILTER (place <= 3) AS precision_at_3,
       sum(useful / log2(place + 1)) FILTER (place <= 3)
           / nullif(sum(useful / log2(ideal_place + 1)) FILTER (ideal_place <= 3), 0) AS ndcg_at_3
FROM (
    SELECT nit, useful,
           row_number() OVER (PARTITION BY nit ORDER BY recomendacion) AS place,
           row_number() OVER (PARTITION BY nit ORDER BY useful DESC) AS ideal_place
    FROM rank_links JOIN verdicts USING (nit, new_id))
GROUP BY nit
