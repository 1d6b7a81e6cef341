-- Partition texts of every distinct landed path.
SELECT path,
       CASE WHEN regexp_matches(path, '^(.*/)?dt=[^/]*/') THEN regexp_extract(path, '^(?:.*/)?dt=([^/]*)/', 1) END AS dt,
       CASE WHEN regexp_matches(path, '^(.*/)?hh=[^/]*/') THEN regexp_extract(path, '^(?:.*/)?hh=([^/]*)/', 1) END AS hh
FROM (SELECT DISTINCT path FROM position_snapshots) s
