-- Coordinate texts of every stop and their numeric values.
SELECT stop_id, stop_lat AS stop_lat_txt, stop_lon AS stop_lon_txt,
       CASE WHEN regexp_matches(trim(stop_lat), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(stop_lat) AS DOUBLE) END AS stop_lat,
       CASE WHEN regexp_matches(trim(stop_lon), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(stop_lon) AS DOUBLE) END AS stop_lon
FROM gtfs_stops
