-- Each distinct date text with the date that it stands for.
SELECT DISTINCT news_final_date,
       CASE WHEN regexp_full_match(replace(news_final_date, '-', ''), '[0-9]{8}')
             AND replace(news_final_date, '-', '') >= '0001'
            THEN try_strptime(replace(news_final_date, '-', ''), '%Y%m%d')::DATE END AS news_date
FROM news
