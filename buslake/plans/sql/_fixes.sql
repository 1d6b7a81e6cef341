-- Positions with a vehicle id, a readable fix time and usable coordinates, with their file.
SELECT *, TRY_CAST(ts_posicao AS TIMESTAMP) AS ts_utc FROM ({_file_positions}) p
WHERE prefixo IS NOT NULL AND TRY_CAST(ts_posicao AS TIMESTAMP) IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
