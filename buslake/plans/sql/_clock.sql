-- Stop times with the departure hour of day, the departure in seconds and the sequence as integer.
SELECT *,
       CASE WHEN strpos(departure_time, ':') > 0
            THEN (((TRY_CAST(trim(split_part(departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS dep_hh,
       CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
            THEN TRY_CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
                 + TRY_CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
                 + TRY_CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s,
       TRY_CAST(trim(stop_sequence) AS BIGINT) AS seq
FROM gtfs_stop_times
