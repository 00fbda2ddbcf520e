-- uses: read_companies_csv, read_news_csv, read_links_csv, latest_lexicon
WITH companies AS (SELECT * EXCLUDE (file_id) FROM read_companies_csv),
     news AS (SELECT * EXCLUDE (file_id) FROM read_news_csv),
     company_news AS (SELECT * EXCLUDE (file_id) FROM read_links_csv),
     topic_lexicon AS (SELECT * FROM latest_lexicon)
SELECT * FROM ${deliverables}
