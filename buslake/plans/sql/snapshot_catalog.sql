-- Files laid out as collector/dt=X/hh=Y/posicao_Z.json, with partition texts and modification time.
SELECT DISTINCT split_part(path, '/', 1) AS collector, path,
       regexp_extract(path, '^([^/]+)/dt=([^/]*)/hh=([^/]*)/posicao_[^/]*\.json$', 2) AS dt,
       regexp_extract(path, '^([^/]+)/dt=([^/]*)/hh=([^/]*)/posicao_[^/]*\.json$', 3) AS hh,
       modified_at
FROM position_snapshots
WHERE regexp_matches(path, '^([^/]+)/dt=([^/]*)/hh=([^/]*)/posicao_[^/]*\.json$') AND length(payload) > 0
