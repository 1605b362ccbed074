WITH texts AS (SELECT DISTINCT msg_id, text FROM short_messages WHERE text <> ''),
starts AS (SELECT text, unnest(range(1, length(text) + 1)) AS place FROM texts),
strings AS (SELECT substr(text, place, size) AS word, CASE WHEN place > 1 THEN substr(text, place - 1, 1) ELSE '' END AS before, substr(text, place + size, 1) AS after
            FROM starts, (SELECT unnest([1, 2, 3, 4]) AS size)
            WHERE place + size - 1 <= length(text) AND regexp_full_match(substr(text, place, size), '[\x{4E00}-\x{9FFF}]+')),
counts AS (SELECT word, count(*) AS n FROM strings GROUP BY word),
found AS (SELECT * FROM counts WHERE n >= 5 AND length(word) > 1 AND word NOT IN (SELECT word FROM lexicon)),
cuts AS (SELECT f.word, min(ln((SELECT sum(n) FROM counts WHERE length(word) = 1) * f.n / (a.n::DOUBLE * b.n))) AS cohesion
         FROM found f, (SELECT unnest([1, 2, 3]) AS cut) JOIN counts a ON a.word = substr(f.word, 1, cut) JOIN counts b ON b.word = substr(f.word, cut + 1)
         WHERE cut < length(f.word) GROUP BY f.word),
sides AS (SELECT word, abs(entropy_before) AS l, abs(entropy_after) AS r
          FROM (SELECT word, entropy(before) * ln(2) AS entropy_before, entropy(after) * ln(2) AS entropy_after FROM strings GROUP BY word))
SELECT word, n AS occurrences, cohesion, l AS left_entropy, r AS right_entropy FROM found JOIN cuts USING (word) JOIN sides USING (word)
