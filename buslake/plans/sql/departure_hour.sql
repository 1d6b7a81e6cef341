-- Hour of day of each distinct timetable clock text.
SELECT departure_time,
       CASE WHEN strpos(departure_time, ':') > 0
            THEN (((TRY_CAST(trim(split_part(departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS hh
FROM (SELECT DISTINCT departure_time FROM gtfs_stop_times WHERE departure_time IS NOT NULL) d
