-- Each trip's first non-NULL departure in numeric stop-sequence order.
SELECT trip_id, arg_min(departure_time, (TRY_CAST(trim(stop_sequence) AS BIGINT) IS NULL,
                                         TRY_CAST(trim(stop_sequence) AS BIGINT), departure_time)) AS departure_time
FROM gtfs_stop_times
WHERE trip_id IS NOT NULL AND departure_time IS NOT NULL
GROUP BY trip_id
