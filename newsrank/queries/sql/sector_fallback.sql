-- uses: rank_links, company_profiles
WITH own AS (
    SELECT nit, subsec, count(new_id) AS n_own
    FROM company_profiles LEFT JOIN rank_links USING (nit)
    WHERE subsec <> ''
    GROUP BY nit, subsec
    HAVING n_own < 3
), pool AS (
    SELECT subsec, new_id, max(score1) AS peer_score
    FROM rank_links JOIN company_profiles USING (nit)
    WHERE score1 IS NOT NULL
    GROUP BY subsec, new_id
)
SELECT nit, new_id, peer_score,
       n_own + row_number() OVER (PARTITION BY nit ORDER BY peer_score DESC, new_id) AS place
FROM own JOIN pool USING (subsec) ANTI JOIN rank_links USING (nit, new_id)
QUALIFY place <= 3
