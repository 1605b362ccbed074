SELECT sentiment::INT AS label, replace(replace(replace(text, chr(9), ' '), chr(10), ' '), chr(13), ' ') AS text
FROM ({review_cleaned}) WHERE review IS NOT NULL
