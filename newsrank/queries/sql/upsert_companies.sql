-- uses: company_rows, read_companies_csv
WITH changes AS (
    SELECT read_companies_csv.* EXCLUDE (file_id), file_id
    FROM read_companies_csv JOIN csv_files USING (file_id)
    WHERE nit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nit
        ORDER BY sent_at DESC, file_id DESC, nombre NULLS LAST, subsec NULLS LAST,
                 desc_ciiu_division NULLS LAST, desc_ciuu_grupo NULLS LAST,
                 desc_ciiuu_clase NULLS LAST) = 1
)
SELECT *, NULL::BIGINT AS file_id, 'unchanged' AS outcome
FROM company_rows ANTI JOIN changes USING (nit)
UNION ALL
SELECT *,
       CASE WHEN nit NOT IN (SELECT nit FROM company_rows) THEN 'inserted'
            WHEN nit IN (SELECT nit FROM (SELECT * EXCLUDE (file_id) FROM changes
                                          EXCEPT SELECT * FROM company_rows)) THEN 'updated'
            ELSE 'unchanged' END
FROM changes
