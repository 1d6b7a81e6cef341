-- Whole text of every non-empty .json file, one row per path.
SELECT path, any_value(payload) AS payload
FROM position_snapshots WHERE path LIKE '%.json' AND length(payload) > 0 GROUP BY path
