SELECT * FROM blurred_counts WHERE density > 0
