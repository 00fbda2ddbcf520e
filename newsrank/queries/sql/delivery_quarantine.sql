-- uses: csv_records, checked_records, required_columns
SELECT file_id, kind, 0::BIGINT AS record_no,
       CASE WHEN required IS NULL THEN 'unknown kind'
            WHEN header IS NULL THEN 'empty file'
            ELSE 'missing column ' || array_to_string(
                list_filter(required, lambda name: NOT list_contains(header, name)), ', ')
       END AS reason,
       raw
FROM csv_files
LEFT JOIN required_columns USING (kind)
LEFT JOIN (SELECT file_id, header, raw FROM csv_records WHERE record_no = 0) USING (file_id)
ANTI JOIN checked_records USING (file_id)
UNION ALL
SELECT file_id, kind, record_no,
       CASE WHEN len(fields) < len(header) THEN 'too few fields'
            WHEN len(fields) > len(header) THEN 'too many fields'
            ELSE 'bad tax id' END,
       raw
FROM checked_records
WHERE record_no > 0 AND NOT good
