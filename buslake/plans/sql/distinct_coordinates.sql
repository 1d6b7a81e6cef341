-- Unique coordinate pairs of loaded stops.
SELECT stop_lat, stop_lon, count(*) AS n_paradas FROM ({gtfs_stops_load}) s GROUP BY ALL
