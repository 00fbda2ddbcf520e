-- uses: company_pairs
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT nit_a, nit_b, count(*) / sum(count(*)) OVER (PARTITION BY nit_a) AS portion
    FROM company_pairs
    GROUP BY nit_a, nit_b
), nodes AS MATERIALIZED (
    SELECT nit_a AS nit, count(*) AS n_partners, count(*) OVER () AS n_nodes
    FROM edges
    GROUP BY nit_a
), walk(step, nit, influence) AS (
    SELECT 0, nit, 1 / n_nodes FROM nodes
    UNION ALL
    SELECT step + 1, nit_b, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(influence * portion)
    FROM walk JOIN edges ON nit_a = nit
    WHERE step < 20
    GROUP BY step, nit_b
)
SELECT nit, n_partners, influence FROM walk JOIN nodes USING (nit) WHERE step = 20
