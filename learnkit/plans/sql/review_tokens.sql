SELECT review_id, tokens FROM ({review_token_lists})
