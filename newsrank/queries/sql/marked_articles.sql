-- uses: clean_articles
-- Lower-cased title and body with the marks that topic_patterns expects.
SELECT new_id,
       chr(1) || regexp_replace(lower(news_title),
           '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g') || chr(2) AS title,
       chr(1) || regexp_replace(lower(news_text_content),
           '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g') || chr(2) AS body
FROM clean_articles
