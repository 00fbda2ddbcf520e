-- uses: read_links_csv
SELECT file_id, count(*) AS n_links, if(sent_at < DATE '2022-08-01', 1, 1 + had_early) AS batch
FROM read_links_csv
JOIN csv_files USING (file_id)
CROSS JOIN (
    SELECT bool_or(sent_at < DATE '2022-08-01')::INTEGER AS had_early
    FROM read_links_csv JOIN csv_files USING (file_id)
)
GROUP BY file_id, batch
