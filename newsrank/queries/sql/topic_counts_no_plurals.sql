-- uses: marked_articles, topic_patterns
SELECT new_id, topic,
       len(regexp_extract_all(title, terms || chr(2))) AS count_tittle,
       len(regexp_extract_all(body, terms || chr(2))) AS count_text
FROM marked_articles, topic_patterns
