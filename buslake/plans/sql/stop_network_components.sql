-- Each stop with the smallest stop reachable from it and the size of that group.
WITH RECURSIVE nodes AS (SELECT DISTINCT stop_id AS node FROM gtfs_stop_times WHERE stop_id IS NOT NULL),
edges AS ({_stop_edges}),
reach(a, b) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b),
comp AS (SELECT a AS stop_id, min(b) AS componente FROM reach GROUP BY a)
SELECT stop_id, componente, count(*) OVER (PARTITION BY componente) AS tamanho FROM comp
