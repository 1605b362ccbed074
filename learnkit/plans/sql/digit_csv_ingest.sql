SELECT CASE WHEN split = 'train' THEN label END AS label, pixels::DOUBLE[] AS features
FROM digit_images WHERE len(pixels) = 784 AND (split = 'test' OR label IS NOT NULL)
