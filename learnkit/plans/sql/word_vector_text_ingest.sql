SELECT word, vector FROM word_vectors
