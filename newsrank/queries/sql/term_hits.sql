-- uses: topic_hits, lexicon_terms
-- Every hit with the first listed term that it is a form of.
WITH hits AS (
    SELECT new_id, topic, true AS in_title, unnest(title_hits) AS hit FROM topic_hits
    UNION ALL
    SELECT new_id, topic, false, unnest(body_hits) FROM topic_hits
), forms AS (
    SELECT topic, lower(term) || ending AS form, arg_min(term, position) AS term
    FROM lexicon_terms, (VALUES (''), ('s'), ('es'), ('ses')) AS endings(ending)
    GROUP BY ALL
)
SELECT new_id, hits.topic, term, in_title
FROM hits JOIN forms ON forms.topic = hits.topic AND form = translate(hit, chr(1) || chr(2), '')
