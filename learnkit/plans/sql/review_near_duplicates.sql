WITH f AS ({review_shingle_fingerprints})
SELECT a.review_id AS review_id_a, b.review_id AS review_id_b, bit_count(xor(a.fp, b.fp))::INT AS distance
FROM f a JOIN f b ON a.review_id < b.review_id
WHERE bit_count(xor(a.fp, b.fp)) <= 3
