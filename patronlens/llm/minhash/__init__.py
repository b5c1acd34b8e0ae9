"""Near-duplicate detection with MinHash."""
