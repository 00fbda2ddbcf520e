-- uses: classify_links
SELECT *
FROM classify_links
WHERE (categoria_1, categoria_2, categoria_2_f) = ('Cliente', 'Ninguna', 'Otra')
ORDER BY nit, new_id
LIMIT 100
