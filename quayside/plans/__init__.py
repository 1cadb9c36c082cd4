"""Domain jobs: each query function takes (spark, base_dir, **params)."""
