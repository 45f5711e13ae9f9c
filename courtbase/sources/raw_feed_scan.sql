-- Newest readable body per URL: bodies that parse as one JSON object, latest fetched_at wins.
SELECT url, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
FROM stat_feeds
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
GROUP BY url
