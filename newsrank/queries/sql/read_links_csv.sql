-- uses: checked_records
SELECT file_id,
       fields[list_position(header, 'nit')]::BIGINT AS nit,
       fields[list_position(header, 'new_id')] AS new_id
FROM checked_records
WHERE kind = 'links' AND record_no > 0 AND good
