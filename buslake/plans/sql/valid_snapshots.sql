-- .json files whose text is exactly one JSON object.
SELECT path, payload FROM (
    SELECT path, any_value(payload) AS payload FROM position_snapshots WHERE path LIKE '%.json' GROUP BY path) f
WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
