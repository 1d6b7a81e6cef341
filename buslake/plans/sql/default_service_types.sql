-- Every service used by trips, labelled Outro.
SELECT DISTINCT service_id, 'Outro' AS tipo_dia FROM gtfs_trips
