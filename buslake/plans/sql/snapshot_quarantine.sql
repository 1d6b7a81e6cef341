-- Files yielding no positions, with the first reason each fails and the payload length.
SELECT path, motivo, length(payload)::BIGINT AS tamanho FROM (
    SELECT path, payload, CASE
        WHEN path NOT LIKE '%.json' THEN 'not_json_file'
        WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
        WHEN lower(regexp_replace(payload, '^\s+|\s+$', '', 'g')) = 'null' THEN 'null_literal'
        WHEN NOT json_valid(payload) THEN 'invalid_json'
        WHEN json_type(payload::JSON) <> 'OBJECT' THEN 'not_object'
        WHEN NOT regexp_matches(path, '^(.*/)?dt=[^/]*/') OR NOT regexp_matches(path, '^(.*/)?hh=[^/]*/') THEN 'no_partition'
        WHEN coalesce(list_sum(list_transform(json_transform(payload, '{"l":[{"vs":["JSON"]}]}').l,
                                              lambda x: coalesce(len(x.vs), 0))), 0) = 0 THEN 'no_vehicles'
        END AS motivo
    FROM (SELECT DISTINCT path, payload FROM position_snapshots) f) q
WHERE motivo IS NOT NULL
