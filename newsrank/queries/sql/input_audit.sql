-- uses: parsed_dates
SELECT 'company_null_nit' AS check_name, count(*) AS n_rows, count(*) - count(nit) AS n_failed
FROM companies
UNION ALL
SELECT 'company_repeated_nit', count(*), count(nit) - count(DISTINCT nit) FROM companies
UNION ALL
SELECT 'company_no_name', count(*), count(*) - count(nullif(nombre, '')) FROM companies
UNION ALL
SELECT 'news_null_id', count(*), count(*) - count(new_id) FROM news
UNION ALL
SELECT 'news_repeated_id', count(*), count(new_id) - count(DISTINCT new_id) FROM news
UNION ALL
SELECT 'news_no_source', count(*),
       count(*) - count(*) FILTER (regexp_matches(news_url_absolute, '(?i)https?://.+?/'))
FROM news
UNION ALL
SELECT 'news_bad_date', count(*), count(*) - count(news_date)
FROM news LEFT JOIN parsed_dates USING (news_final_date)
UNION ALL
SELECT 'news_no_body', count(*), count(*) - count(nullif(news_text_content, '')) FROM news
UNION ALL
SELECT 'link_null_key', count(*), count(*) FILTER (nit IS NULL OR new_id IS NULL)
FROM company_news
UNION ALL
SELECT 'link_repeated', count(*),
       count(nit || ' ' || new_id) - count(DISTINCT nit || ' ' || new_id)
FROM company_news
UNION ALL
SELECT 'link_unknown_company', count(*),
       count(nit) - count(*) FILTER (nit IN (SELECT nit FROM companies))
FROM company_news
UNION ALL
SELECT 'link_unknown_article', count(*),
       count(new_id) - count(*) FILTER (new_id IN (SELECT new_id FROM news))
FROM company_news
