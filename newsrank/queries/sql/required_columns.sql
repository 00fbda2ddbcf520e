-- The columns that a delivered file of each kind must have.
SELECT *
FROM (VALUES
    ('links', ['nit', 'new_id']),
    ('companies', ['nit', 'nombre', 'subsec',
                   'desc_ciiu_division', 'desc_ciuu_grupo', 'desc_ciiuu_clase']),
    ('news', ['new_id', 'news_url_absolute', 'news_init_date',
              'news_final_date', 'news_title', 'news_text_content'])
) AS listed(kind, required)
