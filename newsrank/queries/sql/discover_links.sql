-- uses: trade_names, clean_articles, valid_links
WITH folded AS MATERIALIZED (
    SELECT new_id,
           ' ' || trim(regexp_replace(translate(lower(news_title), 'áéíóúü', 'aeiouu'),
                                      '[^\pL\pN]+', ' ', 'g')) || ' ' AS title,
           ' ' || trim(regexp_replace(translate(lower(news_text_content), 'áéíóúü', 'aeiouu'),
                                      '[^\pL\pN]+', ' ', 'g')) || ' ' AS body
    FROM clean_articles
), found AS (
    SELECT nit, new_id,
           contains(title, ' ' || trade_name || ' ') AS in_title,
           contains(body, ' ' || trade_name || ' ') AS in_body
    FROM trade_names, folded
    WHERE in_title OR in_body
)
SELECT found.*, valid_links.nit IS NOT NULL AS is_candidate
FROM found LEFT JOIN valid_links USING (nit, new_id)
