-- uses: recommendation, upsert_news
SELECT nit, new_id, old.categoria AS old_categoria, old.recomendacion AS old_rank,
       new.categoria AS new_categoria, new.recomendacion AS new_rank
FROM recommendation AS old
FULL JOIN (
    WITH news AS (SELECT * EXCLUDE (fetched_at, outcome) FROM upsert_news)
    SELECT * FROM ${recommendation}) AS new USING (nit, new_id)
