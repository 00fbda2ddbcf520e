-- The latest version of each recrawled article.
SELECT *
FROM news_recrawls
QUALIFY row_number() OVER (
    PARTITION BY new_id
    ORDER BY fetched_at DESC, news_url_absolute NULLS LAST, news_init_date NULLS LAST,
             news_final_date NULLS LAST, news_title NULLS LAST, news_text_content NULLS LAST) = 1
