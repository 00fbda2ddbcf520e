-- Each rated link's deciding rating.
SELECT DISTINCT ON (nit, new_id) *
FROM link_ratings
WHERE useful IN (0, 1)
ORDER BY rated_at DESC, useful DESC
