-- Earliest arrivals for a rider at stop 1000 from 07:00 on Wednesday 2026-03-04: connections between
-- consecutive timed calls are taken one by one until no stop is reached earlier.
WITH RECURSIVE running AS (
    SELECT DISTINCT trip_id FROM gtfs_trips WHERE service_id IN (
        SELECT service_id FROM ({calendar_service_dates}) d WHERE data = DATE '2026-03-04')),
calls AS (
    SELECT stop_id, dep_s,
           lead(stop_id) OVER w AS next_stop, lead(dep_s) OVER w AS next_s
    FROM ({_clock}) t WHERE trip_id IN (SELECT trip_id FROM running) AND seq IS NOT NULL AND dep_s IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY seq, dep_s, stop_id)),
rides AS (SELECT DISTINCT * FROM calls WHERE next_s >= dep_s AND dep_s >= 25200),
walk(stop_id, s) USING KEY (stop_id) AS (
    SELECT '1000', 25200::BIGINT
    UNION
    SELECT r.next_stop, min(r.next_s) FROM walk w JOIN rides r ON r.stop_id = w.stop_id AND r.dep_s >= w.s
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk k WHERE k.stop_id = r.next_stop AND k.s <= r.next_s)
    GROUP BY r.next_stop)
SELECT stop_id, s AS chegada_s, (s - 25200) / 60.0 AS minutos FROM walk
