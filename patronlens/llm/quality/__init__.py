"""Rule-based quality filtering."""
