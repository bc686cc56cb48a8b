SELECT
    file_day,
    count(*) AS n_lines,
    count(*) - count(DISTINCT line) AS n_repeats,
    count(DISTINCT line) FILTER (NOT well_formed) AS n_malformed,
    count(DISTINCT line) FILTER (well_formed) AS n_items,
    count(DISTINCT line) FILTER (well_formed AND stated_day = '') AS n_no_date,
    count(DISTINCT line) FILTER (
        well_formed AND stated_day <> '' AND try_strptime(stated_day, '%d %b %Y') IS NULL
    ) AS n_bad_date,
    count(DISTINCT line) FILTER (well_formed AND coalesce(link, '') = '') AS n_no_link
FROM {{news_items}}
GROUP BY ALL
