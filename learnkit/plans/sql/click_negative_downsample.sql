SELECT DISTINCT id, click::INT AS click FROM impressions
WHERE click = '1' OR (click = '0' AND ('0x' || substr(md5(id), 1, 8))::UBIGINT % 100 < 20)
