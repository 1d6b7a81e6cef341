-- Positions with both partition values, keeping their file's path and collection time.
SELECT * FROM ({_landed_vehicles}) v WHERE dt IS NOT NULL AND hh IS NOT NULL
