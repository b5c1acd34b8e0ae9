"""Line-level deduplication across documents, using only built-in DataFrame functions."""
