-- Every news line with its fields: null if absent, '' if empty.
-- DuckDB has no XML parser. This covers items with flat children that hold plain text or one CDATA section.
WITH children AS (
    SELECT
        line_id,
        name,
        regexp_extract(line, '(?s)<' || name || '(?:/>|>(.*?)</' || name || '>)', 1) AS raw
    FROM rss_lines,
        unnest(['title', 'link', 'description', 'pubDate', 'rss_source', 'rss_language', 'rss_category']) names(name)
    WHERE regexp_matches(line, '<' || name || '/?>')
),
decoded AS (
    SELECT
        line_id,
        name,
        CASE
            WHEN raw LIKE '<![CDATA[%' THEN raw[10:-4]
            WHEN raw = '' THEN ''
            ELSE array_to_string(list_transform(regexp_extract_all(raw, '&[^;]*;|[^&]+'), lambda piece: CASE
                WHEN piece LIKE '&#%' THEN chr(try_cast('0' || piece[3:-2] AS INTEGER))
                ELSE coalesce(MAP {'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"', '&apos;': ''''}[piece], piece)
            END), '')
        END AS text
    FROM children
)
SELECT
    line_id,
    file_day,
    line,
    regexp_full_match(
        line,
        '(?s)<item>(?:<\w+/>|<\w+>(?:[^<&]|&(?:lt|gt|amp|quot|apos|#x?[0-9a-fA-F]+);|<!\[CDATA\[.*?\]\]>)*</\w+>)*</item>'
    ) AS well_formed,
    max(text) FILTER (name = 'title') AS title,
    max(text) FILTER (name = 'link') AS link,
    max(text) FILTER (name = 'description') AS description,
    max(text) FILTER (name = 'rss_source') AS source,
    max(text) FILTER (name = 'rss_language') AS language,
    max(text) FILTER (name = 'rss_category') AS category,
    coalesce(trim((max(text) FILTER (name = 'pubDate'))[6:16]), '') AS stated_day
FROM rss_lines LEFT JOIN decoded USING (line_id)
GROUP BY line_id, file_day, line
