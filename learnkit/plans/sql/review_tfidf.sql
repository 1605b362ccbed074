WITH v AS (SELECT DISTINCT term, df, n_docs FROM ({review_training_counts})),
a AS (SELECT review_id, term, count(*) AS cnt FROM (SELECT review_id, unnest(tokens) AS term FROM ({review_token_lists})) GROUP BY ALL)
SELECT a.review_id, a.term, a.cnt::BIGINT AS count, a.cnt * ln((n_docs + 1.0) / (df + 1.0)) AS weight
FROM a JOIN v USING (term)
