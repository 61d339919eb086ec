"""Customer features, k-means segments and their value labels."""
