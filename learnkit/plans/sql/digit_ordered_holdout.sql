SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) <= 1000 THEN 'test' ELSE 'train' END AS part
FROM digit_images WHERE split = 'train' AND label IS NOT NULL
