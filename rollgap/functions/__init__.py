"""Column expressions for join keys, string similarity, geometry, projection and text formats."""
