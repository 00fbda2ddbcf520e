-- uses: csv_records, required_columns
-- The header and records of the files that have their kind's columns, marked if they are good.
SELECT *,
       fields[list_position(header, 'nit')] AS tax_id,
       len(fields) = len(header)
           AND (kind = 'news' OR tax_id IS NULL OR regexp_full_match(tax_id, '[0-9]{1,18}')) AS good
FROM csv_records JOIN required_columns USING (kind)
WHERE list_has_all(header, required)
