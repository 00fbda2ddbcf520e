-- Every record of every delivered file as a list of values, beside the file's header. Record 0 is
-- the header itself.
WITH split AS (
    SELECT file_id, kind, sent_at,
           list_filter(
               list_transform(
                   regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                      '(?:"[^"]*"|[^"\n])*\n?'),
                   lambda line: regexp_replace(line, '\r?\n$', '')),
               lambda line: line <> '') AS lines
    FROM csv_files
), parsed AS (
    SELECT file_id, kind, sent_at, lines,
           list_transform(lines, lambda line: list_transform(
               regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           )) AS records
    FROM split
)
SELECT file_id, kind, sent_at, records[1] AS header, unnest(records) AS fields,
       unnest(lines) AS raw, generate_subscripts(records, 1) - 1 AS record_no
FROM parsed
