-- Every trips row with its service's day type (NULL when not in the calendar).
SELECT t.trip_id, t.service_id, c.tipo_dia
FROM gtfs_trips t LEFT JOIN ({calendar_day_type}) c ON t.service_id = c.service_id
