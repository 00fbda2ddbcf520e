-- uses: company_rows
-- The name is cut into pieces of one white-space character and the word after it.
SELECT * REPLACE (
    array_to_string(list_filter(
        regexp_extract_all(lower(nombre), '(?s)[\s\v\x{85}\pZ][\pL\pN_]+|.'),
        lambda piece: NOT (length(piece) > 1 AND piece[2:] IN ('sa', 'ltd', 'ltda'))
    ), '') AS nombre)
FROM company_rows
