-- uses: valid_links, company_profiles, clean_articles
-- One row per link and search term: how the term is read, and its counts as pattern and as text.
-- Classes such as \w are left as they are here, so they cover ASCII only.
WITH listed AS (
    SELECT nit, unnest(['nombre', 'subsec', 'desc_ciuu_grupo']) AS field,
           unnest([nombre, subsec, desc_ciuu_grupo]) AS term
    FROM company_profiles
), tried AS MATERIALIZED (
    SELECT *, try(regexp_matches('', term)) AS matches_empty FROM listed
), readings AS MATERIALIZED (
    SELECT nit, field, term,
           CASE WHEN coalesce(term, '') = '' THEN NULL
                WHEN translate(term, '\.^$*+?()[]{}|', '') = term THEN 'literal'
                WHEN matches_empty IS NULL THEN 'invalid pattern'
                WHEN matches_empty THEN 'matches empty text'
                ELSE 'pattern' END AS mode,
           if(mode = 'pattern', '(?i)' || term, NULL) AS pattern
    FROM tried
)
SELECT nit, new_id, field, term, mode,
       if(term <> '', len(string_split(title, lower(term))) - 1, 0) AS literal_title,
       if(term <> '', len(string_split(body, lower(term))) - 1, 0) AS literal_body,
       coalesce(len(regexp_extract_all(title, pattern)), literal_title) AS in_title,
       coalesce(len(regexp_extract_all(body, pattern)), literal_body) AS in_body
FROM valid_links
JOIN readings USING (nit)
JOIN (SELECT new_id, lower(news_title) AS title, lower(news_text_content) AS body
      FROM clean_articles) USING (new_id)
