-- uses: relevant_links, valid_links
SELECT (SELECT count(DISTINCT nit) FROM relevant_links) AS n_clients,
       (SELECT count(DISTINCT nit) FROM valid_links) AS n_linked,
       (SELECT count(DISTINCT nit) FROM companies) AS n_companies
