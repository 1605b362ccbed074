SELECT image_id, label, list_filter(range(0, 784), lambda i: pixels[i + 1] > 40)::INT[] AS on
FROM digit_images WHERE len(pixels) = 784
