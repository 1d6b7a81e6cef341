-- First and last planned start and trips per route, direction and day type.
SELECT d.route_id, d.direction_id, c.tipo_dia, min(s) AS primeira_s, max(s) AS ultima_s, count(*) AS viagens
FROM (SELECT *, CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
                     THEN TRY_CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
                          + TRY_CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
                          + TRY_CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS s
      FROM ({trip_departures}) t) d
LEFT JOIN ({calendar_day_type}) c ON d.service_id = c.service_id
WHERE s IS NOT NULL
GROUP BY ALL
