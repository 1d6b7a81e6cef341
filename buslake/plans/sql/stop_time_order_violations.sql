-- Timed stops departing earlier than the previous timed stop of their trip.
SELECT trip_id, stop_sequence, departure_time, partida_anterior FROM (
    SELECT trip_id, seq AS stop_sequence, departure_time, dep_s,
           lag(dep_s) OVER w AS prev_s, lag(departure_time) OVER w AS partida_anterior
    FROM ({_clock}) c WHERE seq IS NOT NULL AND dep_s IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY seq, dep_s, departure_time)) x
WHERE dep_s < prev_s
