SELECT voter_key AS a, address_key AS b FROM match_reviews
