-- uses: pattern_counts
SELECT nit, new_id,
       name.in_title AS count_name_tittle, name.in_body AS count_name_text,
       sect.in_title AS count_sect_tittle, sect.in_body AS count_sect_text,
       ciiu.in_title AS count_ciiu_tittle, ciiu.in_body AS count_ciiu_text,
       name.mode AS name_mode, sect.mode AS sect_mode, ciiu.mode AS ciiu_mode
FROM (FROM pattern_counts WHERE field = 'nombre') AS name
JOIN (FROM pattern_counts WHERE field = 'subsec') AS sect USING (nit, new_id)
JOIN (FROM pattern_counts WHERE field = 'desc_ciuu_grupo') AS ciiu USING (nit, new_id)
