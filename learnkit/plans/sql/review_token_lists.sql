SELECT review_id, split, sentiment,
       list_filter(regexp_split_to_array(lower(text), '[ \t\n\v\f\r]+'), lambda t: t <> '' AND NOT list_contains(stop, t)) AS tokens
FROM ({review_cleaned}), ({english_stop_words})
WHERE review IS NOT NULL
