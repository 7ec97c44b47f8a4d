-- Every page against every rule, with no hashing.
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located AS page LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules AS r
    WHERE ends_with('.' || page.host, '.' || r.host) AND starts_with(page.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) ON true
