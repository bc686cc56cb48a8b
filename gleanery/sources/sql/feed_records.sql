-- The non-blank lines of known feeds, with their number of fields and their fields by header name.
WITH split AS (
    SELECT
        line_id,
        feed,
        string_split(header_line, sep) AS names,
        list_transform(
            regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']', 1),
            lambda raw: nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        ) AS fields
    FROM feed_lines JOIN feed_files USING (feed)
    WHERE NOT regexp_full_match(line, '[ \t-\r]*')
)
SELECT
    line_id,
    feed,
    len(fields) - len(names) AS surplus,
    upper(replace(fields[list_position(names, 'Hersteller')], 'ß', 'ss')) AS brand,
    fields[list_position(names, 'Artikelnummer')] AS article_no,
    fields[list_position(names, 'EAN')] AS ean,
    fields[list_position(names, 'Bezeichnung')] AS title,
    fields[list_position(names, 'Preis')] AS price,
    fields[list_position(names, 'Bestand')] AS stock
FROM split
