-- uses: company_pairs, article_topics, company_rows
WITH RECURSIVE allies AS MATERIALIZED (
    SELECT DISTINCT nit_a, nit_b
    FROM company_pairs JOIN article_topics USING (new_id)
    WHERE categoria_2 = 'Alianzas'
), reach(nit, member) AS (
    SELECT nit, nit FROM company_rows
    UNION
    SELECT nit, nit_b FROM reach JOIN allies ON nit_a = member
)
SELECT nit, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY nit
