-- DuckDB's edit distance counts bytes, so the one differing character is looked for by position.
WITH brands AS (
    SELECT trim(brand, ' ') AS name, count(*) AS n FROM {{feed_records}} WHERE length(name) >= 4 GROUP BY ALL
)
SELECT a.name AS brand, a.n AS n_records, b.name AS suggestion, b.n AS n_suggestion
FROM brands a JOIN brands b ON b.n > a.n AND abs(length(a.name) - length(b.name)) <= 1
WHERE list_bool_or(list_transform(range(greatest(length(a.name), length(b.name))), lambda i:
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    )
))
QUALIFY 1 = row_number() OVER (PARTITION BY a.name ORDER BY b.n DESC, b.name)
