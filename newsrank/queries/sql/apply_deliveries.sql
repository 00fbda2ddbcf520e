-- uses: categorization, upsert_companies, append_link_batches, pooled_news
SELECT after.*,
       CASE WHEN before.categoria IS NULL THEN 'inserted'
            WHEN before.participacion <> after.participacion
                 OR before.categoria <> after.categoria THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    WITH companies AS (SELECT * EXCLUDE (file_id, outcome) FROM upsert_companies),
         news AS (SELECT * FROM pooled_news),
         company_news AS (SELECT nit, new_id FROM append_link_batches)
    SELECT * FROM ${deliverables}) AS after
LEFT JOIN categorization AS before USING (nit, new_id)
