-- Undirected edges between consecutive distinct stops of each trip, in both directions.
WITH ordered AS (
    SELECT stop_id, lag(stop_id) OVER (PARTITION BY trip_id ORDER BY q, stop_id) AS prev
    FROM (SELECT trip_id, stop_id, TRY_CAST(trim(stop_sequence) AS BIGINT) AS q FROM gtfs_stop_times) s
    WHERE q IS NOT NULL),
pairs AS (SELECT DISTINCT least(prev, stop_id) AS a, greatest(prev, stop_id) AS b
          FROM ordered WHERE prev IS NOT NULL AND prev <> stop_id)
SELECT a AS src, b AS dst FROM pairs UNION ALL SELECT b, a FROM pairs
