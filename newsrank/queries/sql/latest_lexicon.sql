-- uses: read_lexicon
-- The topics of the highest accepted revision. An empty object is accepted but has no topics.
SELECT topic, terms
FROM read_lexicon
WHERE revision = (
    SELECT max(revision) FROM lexicon_files
    WHERE revision IN (SELECT revision FROM read_lexicon)
       OR regexp_full_match(json_text, '\s*\{\s*\}\s*'))
