-- The smallest raw row of each article id.
SELECT *
FROM news
WHERE new_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY new_id
    ORDER BY news_url_absolute NULLS LAST, news_init_date NULLS LAST, news_final_date NULLS LAST,
             news_title NULLS LAST, news_text_content NULLS LAST) = 1
