-- Planned departures per stop, day type and hour of day.
WITH types AS ({calendar_day_type})
SELECT st.stop_id, ty.tipo_dia, hh, count(*) AS partidas
FROM (SELECT trip_id, stop_id,
             CASE WHEN strpos(departure_time, ':') > 0
                  THEN (((TRY_CAST(trim(split_part(departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS hh
      FROM gtfs_stop_times) st
JOIN gtfs_trips t ON st.trip_id = t.trip_id
LEFT JOIN types ty ON t.service_id = ty.service_id
WHERE hh IS NOT NULL
GROUP BY ALL
