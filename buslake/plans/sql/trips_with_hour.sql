-- Trips with departure, day type and departure hour; trips without a readable hour dropped.
SELECT trip_id, route_id, service_id, direction_id, departure_time, tipo_dia, hh FROM (
    SELECT d.trip_id, d.route_id, d.service_id, TRY_CAST(trim(d.direction_id) AS INTEGER) AS direction_id,
           d.departure_time, c.tipo_dia,
           CASE WHEN strpos(d.departure_time, ':') > 0
                THEN (((TRY_CAST(trim(split_part(d.departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS hh
    FROM ({trip_departures}) d LEFT JOIN ({calendar_day_type}) c ON d.service_id = c.service_id) x
WHERE hh IS NOT NULL
