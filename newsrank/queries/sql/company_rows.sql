-- The smallest raw row of each tax id.
SELECT *
FROM companies
WHERE nit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nit
    ORDER BY nombre NULLS LAST, subsec NULLS LAST, desc_ciiu_division NULLS LAST,
             desc_ciuu_grupo NULLS LAST, desc_ciiuu_clase NULLS LAST) = 1
