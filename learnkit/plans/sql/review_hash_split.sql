SELECT review_id, (('0x' || substr(md5(text), 1, 8))::UBIGINT % 100)::INT AS bucket,
       CASE WHEN ('0x' || substr(md5(text), 1, 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS part
FROM ({review_cleaned}) WHERE split = 'train' AND sentiment IS NOT NULL AND review IS NOT NULL
