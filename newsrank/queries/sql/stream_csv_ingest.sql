-- uses: checked_records
SELECT file_id, kind, count(record_no) > 0 AS loaded,
       count(*) FILTER (record_no > 0 AND good) AS n_accepted,
       count(*) FILTER (record_no > 0 AND NOT good) AS n_rejected
FROM csv_files LEFT JOIN checked_records USING (file_id, kind)
GROUP BY file_id, kind
