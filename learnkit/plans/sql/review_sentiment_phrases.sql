WITH docs AS (SELECT review_id, sentiment, list_filter(regexp_split_to_array(lower(replace(replace(replace(review, '"', ''), chr(92), ''), '<br />', '')), '[ \t\n\x0B\f\r]+'), lambda t: t <> '') AS tokens
              FROM (SELECT DISTINCT * FROM reviews) WHERE split = 'train' AND sentiment IN (0, 1) AND review IS NOT NULL),
terms AS (SELECT DISTINCT review_id, sentiment, unnest(list_concat(tokens, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term FROM docs),
counts AS (SELECT term, count(*) FILTER (sentiment = 1) AS p, count(*) FILTER (sentiment = 0) AS n FROM terms GROUP BY term HAVING count(*) >= 5),
odds AS (SELECT term, p, n, (p + 0.5::DOUBLE) * (big_n - n + 0.5) / ((n + 0.5::DOUBLE) * (big_p - p + 0.5)) AS r,
                sqrt(1 / (p + 0.5::DOUBLE) + 1 / (big_p - p + 0.5::DOUBLE) + 1 / (n + 0.5::DOUBLE) + 1 / (big_n - n + 0.5::DOUBLE)) AS e
         FROM counts, (SELECT count(*) FILTER (sentiment = 1) AS big_p, count(*) FILTER (sentiment = 0) AS big_n FROM docs))
SELECT term, p AS positive_reviews, n AS negative_reviews, r AS odds_ratio, r * exp(-1.96 * e) AS odds_low, r * exp(1.96 * e) AS odds_high FROM odds
