-- Most trips of a route under way at once in each hour: for every start of a trip, and for every full hour
-- one runs through, the trips under way at that moment are counted.
WITH runs AS (
    SELECT DISTINCT t.route_id, t.trip_id, date_diff('day', DATE '2026-03-02', d.data) * 86400 + s.inicio_s AS a,
           date_diff('day', DATE '2026-03-02', d.data) * 86400 + s.fim_s AS b
    FROM gtfs_trips t JOIN ({calendar_service_dates}) d ON d.service_id = t.service_id
    JOIN ({trip_planned_duration}) s ON s.trip_id = t.trip_id
    WHERE d.data BETWEEN DATE '2026-03-02' AND DATE '2026-03-08' AND s.fim_s > s.inicio_s),
moments AS (
    SELECT route_id, a AS m FROM runs
    UNION
    SELECT route_id, unnest(range((a // 3600 + 1) * 3600, b, 3600)) FROM runs),
counted AS (
    SELECT m.route_id, m.m, count(*) AS n FROM moments m JOIN runs r ON r.route_id = m.route_id AND r.a <= m.m AND r.b > m.m GROUP BY ALL)
SELECT route_id, (DATE '2026-03-02' + (m // 86400)::INTEGER)::DATE AS data, (m // 3600 % 24)::INTEGER AS hora, max(n) AS frota_necessaria
FROM counted GROUP BY ALL
