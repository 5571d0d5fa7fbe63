SELECT a, b FROM candidate_pairs
