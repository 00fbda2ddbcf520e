-- uses: checked_records
SELECT file_id,
       fields[list_position(header, 'nit')]::BIGINT AS nit,
       fields[list_position(header, 'nombre')] AS nombre,
       fields[list_position(header, 'subsec')] AS subsec,
       fields[list_position(header, 'desc_ciiu_division')] AS desc_ciiu_division,
       fields[list_position(header, 'desc_ciuu_grupo')] AS desc_ciuu_grupo,
       fields[list_position(header, 'desc_ciiuu_clase')] AS desc_ciiuu_clase
FROM checked_records
WHERE kind = 'companies' AND record_no > 0 AND good
