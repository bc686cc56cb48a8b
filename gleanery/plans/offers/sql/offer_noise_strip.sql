-- In DuckDB's patterns $ is the very end, so a final line feed is matched and put back.
WITH steps AS (
    SELECT
        line_id,
        product,
        list_reduce(
            [product, 'PNEUMATICO', 'CHIODABILE', 'CHIODATO', 'RINNOVATI', '(', ')', 'MFS', 'FSL', 'NORDIC',
             'STREET CAR', 'COMPOUND'],
            lambda name, word: replace(name, word, '')
        ) AS no_words,
        regexp_replace(no_words, ' CON .+(\n?)$', '\1') AS no_extras,
        replace(replace(no_extras, ' DOPPIA INDENTIFICAZIONE ', ' '), ' DOPPIE INDICAZIONI ', ' ') AS no_notes,
        regexp_replace(regexp_replace(no_notes, ' \*.+(\n?)$', ' \1'), ' SCT+(\n?)$', ' \1') AS no_tail
    FROM {{parsed_offers}}
)
SELECT line_id, product,
    regexp_replace(regexp_replace(no_tail, ' +', ' ', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS clean_name
FROM steps
