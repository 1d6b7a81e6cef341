-- Fewest consecutive-stop hops from the central terminal 1000 to every reachable stop,
-- as a breadth-first search: each round adds the neighbours not reached before.
WITH RECURSIVE nodes AS (SELECT DISTINCT stop_id AS node FROM gtfs_stop_times WHERE stop_id IS NOT NULL),
edges AS ({_stop_edges}),
walk(node, d) USING KEY (node) AS (
    SELECT node, 0 FROM nodes WHERE node = '1000'
    UNION
    SELECT e.dst, min(w.d) + 1 FROM walk w JOIN edges e ON e.src = w.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.node = e.dst)
    GROUP BY e.dst)
SELECT node AS stop_id, d::BIGINT AS saltos FROM walk
