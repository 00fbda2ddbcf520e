-- uses: company_rows
SELECT nit, trade_name,
       greatest(count(trade_name) OVER (PARTITION BY trade_name) - 1, 0) AS n_namesakes
FROM (
    SELECT nit,
           trim(regexp_replace(translate(lower(nombre), 'áéíóúü', 'aeiouu'),
                               '[^\pL\pN]+', ' ', 'g')) AS folded,
           nullif(trim(string_split_regex(folded || ' ', ' (sa|s a|sas|ltd|ltda|y cia) ')[1]), '')
               AS trade_name
    FROM company_rows)
