-- Standard stop columns with numeric coordinates, stops lacking one dropped.
SELECT * FROM (
    SELECT stop_id, stop_code, stop_name, stop_desc,
           CASE WHEN regexp_matches(trim(stop_lat), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(stop_lat) AS DOUBLE) END AS stop_lat,
           CASE WHEN regexp_matches(trim(stop_lon), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(stop_lon) AS DOUBLE) END AS stop_lon,
           zone_id, stop_url, TRY_CAST(trim(location_type) AS INTEGER) AS location_type, parent_station
    FROM gtfs_stops) s
WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
