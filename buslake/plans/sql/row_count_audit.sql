-- Rows read, kept and dropped at each cleaning step.
WITH files AS (SELECT DISTINCT path FROM position_snapshots WHERE path LIKE '%.json'),
flat AS ({_landed_vehicles}),
stops AS ({coerce_coordinates}),
deps AS (SELECT CASE WHEN strpos(departure_time, ':') > 0
                     THEN TRY_CAST(trim(split_part(departure_time, ':', 1)) AS BIGINT) END AS h
         FROM ({trip_departures}) d)
SELECT 'snapshot_files' AS metric, count(*) AS valor FROM files
UNION ALL SELECT 'snapshot_files_valid', count(DISTINCT path) FROM flat
UNION ALL SELECT 'positions_flat', count(*) FROM flat
UNION ALL SELECT 'positions_partitioned', count(*) FROM flat WHERE dt IS NOT NULL AND hh IS NOT NULL
UNION ALL SELECT 'stops_read', count(*) FROM stops
UNION ALL SELECT 'stops_kept', count(*) FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
UNION ALL SELECT 'stops_dropped', count(*) FROM stops WHERE stop_lat IS NULL OR stop_lon IS NULL
UNION ALL SELECT 'trips_read', count(*) FROM deps
UNION ALL SELECT 'trips_with_hour', count(*) FROM deps WHERE h IS NOT NULL
UNION ALL SELECT 'trips_dropped', count(*) FROM deps WHERE h IS NULL
