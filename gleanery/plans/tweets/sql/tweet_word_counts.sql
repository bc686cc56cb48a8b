SELECT word, count(*) AS n
FROM (
    SELECT unnest(string_split_regex(
        lower(regexp_replace(text, 'http?://.+', '', 'g')), '[!"#''(),\-./0-9:?@\\\t-\r\x85\pZ]'
    )) AS word
    FROM {{archive_versions}}
)
WHERE length(word) >= 3
GROUP BY ALL
HAVING n >= 2
