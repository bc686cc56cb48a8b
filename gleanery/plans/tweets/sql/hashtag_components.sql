WITH RECURSIVE links AS {{hashtag_links}},
reach(tag, origin) AS (
    SELECT tag, tag FROM links GROUP BY tag HAVING tag < min(other_tag)
    UNION SELECT other_tag, origin FROM reach JOIN links USING (tag) WHERE origin < other_tag
)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS n_tags, n_links
FROM (SELECT tag, min(origin) AS component FROM reach GROUP BY ALL)
JOIN (SELECT tag, count(*) AS n_links FROM links GROUP BY ALL) USING (tag)
