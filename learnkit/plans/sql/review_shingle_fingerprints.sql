WITH tk AS (SELECT review_id, list_filter(regexp_split_to_array(lower(text), '[ \t\n\v\f\r]+'), lambda t: t <> '') AS toks
            FROM ({review_cleaned}) WHERE review IS NOT NULL),
sh AS (SELECT review_id, CASE WHEN len(toks) < 3 THEN [array_to_string(toks, ' ')]
                              ELSE [array_to_string(toks[i:i + 2], ' ') FOR i IN range(1, len(toks) - 1)] END AS shs
       FROM tk WHERE len(toks) > 0),
h AS (SELECT review_id, (('0x' || substr(md5(s), 1, 16))::UBIGINT) AS hv FROM (SELECT review_id, unnest(shs) AS s FROM sh)),
b AS (SELECT review_id, k, sum(((hv >> k::UBIGINT) & 1::UBIGINT)::INT) AS ones, count(*) AS n FROM h, range(64) r(k) GROUP BY ALL)
SELECT review_id, sum(CASE WHEN 2 * ones > n THEN (1::UBIGINT << k::UBIGINT) ELSE 0::UBIGINT END)::UBIGINT AS fp FROM b GROUP BY review_id
