WITH objects AS MATERIALIZED (
    SELECT revision,
           map_entries(try_cast(try_cast(json_text AS JSON) AS MAP(VARCHAR, JSON))) AS entries
    FROM lexicon_files
), topics AS (
    SELECT revision, (generate_subscripts(entries, 1) - 1)::INTEGER AS topic_pos,
           unnest(entries, recursive := true)
    FROM objects
)
SELECT revision, topic_pos, key AS topic, try_cast(value AS VARCHAR[]) AS terms
FROM topics
QUALIFY bool_and(coalesce(
    json_type(value) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(value, '$[*]')),
    false)) OVER (PARTITION BY revision)
