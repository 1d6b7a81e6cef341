-- Runs of two-minute slots between a collector's first and last poll that no valid snapshot fills.
WITH slots AS (
    SELECT DISTINCT split_part(v.path, '/', 1) AS collector,
           time_bucket(INTERVAL 2 MINUTE, s.collected_at) AS slot
    FROM ({valid_snapshots}) v JOIN position_snapshots s USING (path)),
pairs AS (SELECT *, lag(slot) OVER (PARTITION BY collector ORDER BY slot) AS before FROM slots)
SELECT collector, before + INTERVAL 2 MINUTE AS inicio, slot - INTERVAL 2 MINUTE AS fim,
       date_diff('minute', before, slot) // 2 - 1 AS polls_perdidos
FROM pairs WHERE slot > before + INTERVAL 2 MINUTE
