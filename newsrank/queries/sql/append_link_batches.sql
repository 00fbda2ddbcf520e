-- uses: read_links_csv
SELECT nit, new_id, NULL::BIGINT AS file_id FROM company_news
UNION ALL
SELECT nit, new_id, file_id FROM read_links_csv
