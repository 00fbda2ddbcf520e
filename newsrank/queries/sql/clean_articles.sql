-- uses: article_rows, parsed_dates
SELECT new_id, news_url_absolute, news_init_date, news_final_date,
       coalesce(news_title, '') AS news_title,
       coalesce(news_text_content, '') AS news_text_content,
       nullif(regexp_extract(news_url_absolute, '(?i)https?://.+?/'), '') AS fuente,
       news_date
FROM article_rows LEFT JOIN parsed_dates USING (news_final_date)
