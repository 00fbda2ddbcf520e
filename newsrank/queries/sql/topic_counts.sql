-- uses: topic_hits
SELECT new_id, topic, len(title_hits) AS count_tittle, len(body_hits) AS count_text
FROM topic_hits
