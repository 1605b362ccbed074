WITH t AS (SELECT * FROM ({review_token_lists}) WHERE split = 'train' AND sentiment IS NOT NULL),
c AS (SELECT review_id, term, count(*) AS cnt FROM (SELECT review_id, unnest(tokens) AS term FROM t) GROUP BY ALL),
v AS (SELECT term, count(*) AS df, sum(cnt) AS total FROM c GROUP BY term HAVING count(*) >= 5
      ORDER BY total DESC, term LIMIT 819200)
SELECT c.review_id, c.term, c.cnt, v.df, (SELECT count(*) FROM t) AS n_docs FROM c JOIN v USING (term)
