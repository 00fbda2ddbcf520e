-- uses: read_news_csv
-- The stored articles and the delivered ones together.
SELECT * FROM news
UNION ALL
SELECT * EXCLUDE (file_id) FROM read_news_csv
