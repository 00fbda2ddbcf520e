-- uses: checked_records
SELECT file_id,
       fields[list_position(header, 'new_id')] AS new_id,
       fields[list_position(header, 'news_url_absolute')] AS news_url_absolute,
       fields[list_position(header, 'news_init_date')] AS news_init_date,
       fields[list_position(header, 'news_final_date')] AS news_final_date,
       fields[list_position(header, 'news_title')] AS news_title,
       fields[list_position(header, 'news_text_content')] AS news_text_content
FROM checked_records
WHERE kind = 'news' AND record_no > 0 AND good
