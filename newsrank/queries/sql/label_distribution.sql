-- uses: classify_links
SELECT categoria_1, categoria_2, categoria_2_f, count(*) AS cnt, count(DISTINCT nit) AS n_clients
FROM classify_links
GROUP BY ALL
