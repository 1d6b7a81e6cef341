-- Headsign spellings per line and direction, exact and after NFC composition and trimming.
WITH p AS (SELECT cod_linha, sentido, letreiro_origem, letreiro_destino, count(*) AS registros
           FROM ({positions}) x GROUP BY ALL),
c AS (SELECT cod_linha, sentido, count(*) AS variantes,
             count(DISTINCT (nfc_normalize(trim(letreiro_origem)), nfc_normalize(trim(letreiro_destino)))) AS variantes_normalizadas
      FROM p GROUP BY ALL)
SELECT p.cod_linha, p.sentido, p.letreiro_origem, p.letreiro_destino, p.registros, c.variantes,
       c.variantes_normalizadas
FROM p JOIN c ON p.cod_linha IS NOT DISTINCT FROM c.cod_linha AND p.sentido IS NOT DISTINCT FROM c.sentido
