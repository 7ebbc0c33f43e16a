"""DataFrame operators: tokenizing, counting, indexing, ranking, versions and sketches."""
