-- uses: marked_articles, topic_patterns
SELECT new_id, topic,
       regexp_extract_all(title, terms || '(?:s|es|ses)?' || chr(2)) AS title_hits,
       regexp_extract_all(body, terms || '(?:s|es|ses)?' || chr(2)) AS body_hits
FROM marked_articles, topic_patterns
