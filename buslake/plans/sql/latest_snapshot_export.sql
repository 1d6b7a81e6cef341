-- Per collector, the catalogued file with the greatest modification time (ties: greatest path).
SELECT collector, path, modified_at, payload FROM (
    SELECT split_part(path, '/', 1) AS collector, path, modified_at, payload,
           row_number() OVER (PARTITION BY split_part(path, '/', 1) ORDER BY modified_at DESC, path DESC) AS r
    FROM position_snapshots
    WHERE regexp_matches(path, '^[^/]+/dt=[^/]*/hh=[^/]*/posicao_[^/]*\.json$') AND length(payload) > 0) c
WHERE r = 1
