-- uses: classify_links, categorization, link_signals, rank_links, recommendation
SELECT 'classified' AS stage, count(*) AS n_rows, count(DISTINCT nit) AS n_clients,
       count(DISTINCT new_id) AS n_articles, 41::BIGINT AS n_columns
FROM classify_links
UNION ALL
SELECT 'categorization', count(*), count(DISTINCT nit), count(DISTINCT new_id), 5
FROM categorization
UNION ALL
SELECT 'signals', count(*), count(DISTINCT nit), count(DISTINCT new_id), 20
FROM link_signals
UNION ALL
SELECT 'ranked', count(*), count(DISTINCT nit), count(DISTINCT new_id), 25
FROM rank_links
UNION ALL
SELECT 'recommendation', count(*), count(DISTINCT nit), count(DISTINCT new_id), 6
FROM recommendation
