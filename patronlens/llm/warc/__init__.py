"""Read and write WARC web archives (ISO 28500)."""
