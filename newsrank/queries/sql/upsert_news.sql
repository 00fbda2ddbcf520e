-- uses: article_rows, latest_recrawls
SELECT *, NULL::TIMESTAMP AS fetched_at, 'unchanged' AS outcome
FROM article_rows ANTI JOIN latest_recrawls USING (new_id)
UNION ALL
SELECT *,
       CASE WHEN new_id NOT IN (SELECT new_id FROM article_rows) THEN 'inserted'
            WHEN new_id IN (SELECT new_id FROM (SELECT * EXCLUDE (fetched_at) FROM latest_recrawls
                                                EXCEPT SELECT * FROM article_rows)) THEN 'updated'
            ELSE 'unchanged' END
FROM latest_recrawls
