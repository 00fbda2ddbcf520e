-- uses: marked_articles, topic_patterns, topic_counts
SELECT folded.*,
       folded.count_tittle + folded.count_text - usual.count_tittle - usual.count_text AS gained
FROM (
    SELECT new_id, topic,
           len(regexp_extract_all(translate(title, 'áéíóúü', 'aeiouu'), pattern)) AS count_tittle,
           len(regexp_extract_all(translate(body, 'áéíóúü', 'aeiouu'), pattern)) AS count_text
    FROM marked_articles,
         (SELECT topic, translate(terms, 'áéíóúü', 'aeiouu') || '(?:s|es|ses)?' || chr(2) AS pattern
          FROM topic_patterns)) AS folded
JOIN topic_counts AS usual USING (new_id, topic)
