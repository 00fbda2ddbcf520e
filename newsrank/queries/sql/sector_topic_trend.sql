-- uses: relevant_links, company_profiles
WITH weekly AS (
    SELECT subsec, categoria_2_f AS categoria, date_trunc('week', news_date)::DATE AS week_start,
           count(DISTINCT new_id) AS n_articles
    FROM relevant_links JOIN company_profiles USING (nit)
    WHERE subsec <> '' AND news_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(previous.n_articles, 0) AS n_previous,
       this.n_articles / sum(this.n_articles) OVER (PARTITION BY this.subsec, this.week_start)
           AS topic_share
FROM weekly AS this
LEFT JOIN weekly AS previous
    ON previous.subsec = this.subsec AND previous.categoria = this.categoria
   AND previous.week_start = this.week_start - 7
