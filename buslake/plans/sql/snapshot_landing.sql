-- Every landed path once, under the date and hour of its collection.
SELECT strftime(collected_at, '%Y-%m-%d') AS dt, strftime(collected_at, '%H') AS hh, path, collected_at, payload
FROM (SELECT DISTINCT path, collected_at, payload FROM position_snapshots) s
