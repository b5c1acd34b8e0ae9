"""SimHash fingerprinting and near-duplicate search, using only built-in DataFrame functions."""
