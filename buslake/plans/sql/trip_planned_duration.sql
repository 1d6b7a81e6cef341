-- Running time from the first to the last timed stop of each trip.
WITH timed AS (
    SELECT trip_id, TRY_CAST(trim(stop_sequence) AS BIGINT) AS q,
           TRY_CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
           + TRY_CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
           + TRY_CAST(split_part(departure_time, ':', 3) AS BIGINT) AS s
    FROM gtfs_stop_times
    WHERE regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$'))
SELECT trip_id, arg_min(s, (q, s)) AS inicio_s, arg_max(s, (q, s)) AS fim_s,
       (arg_max(s, (q, s)) - arg_min(s, (q, s))) / 60.0 AS duracao_min, count(*) AS n_horarios
FROM timed WHERE q IS NOT NULL GROUP BY trip_id
