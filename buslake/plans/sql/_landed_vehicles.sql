-- Every vehicle of every valid .json file, with the file's path and collection time.
WITH files AS (
    SELECT path, any_value(payload) AS payload, any_value(collected_at) AS collected_at
    FROM position_snapshots WHERE path LIKE '%.json' GROUP BY path),
docs AS (
    SELECT path, collected_at, json_transform(payload,
        '{"hr":"VARCHAR","l":[{"c":"VARCHAR","sl":"BIGINT","lt0":"VARCHAR","lt1":"VARCHAR","vs":[{"p":"VARCHAR","a":"BOOLEAN","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}') AS d
    FROM files
    WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
lines AS (SELECT path, collected_at, d.hr AS hr, unnest(d.l) AS line FROM docs),
vehicles AS (SELECT path, collected_at, hr, line.c AS c, line.sl AS sl, line.lt0 AS lt0, line.lt1 AS lt1,
                    unnest(line.vs) AS v FROM lines)
SELECT path, collected_at,
       CASE WHEN regexp_matches(path, '^(.*/)?dt=[^/]*/') THEN regexp_extract(path, '^(?:.*/)?dt=([^/]*)/', 1) END AS dt,
       CASE WHEN regexp_matches(path, '^(.*/)?hh=[^/]*/') THEN regexp_extract(path, '^(?:.*/)?hh=([^/]*)/', 1) END AS hh,
       hr, c AS cod_linha, lt0 AS letreiro_origem, lt1 AS letreiro_destino, sl AS sentido,
       v.p AS prefixo, v.a AS acessivel, v.ta AS ts_posicao, v.py AS lat, v.px AS lon
FROM vehicles
