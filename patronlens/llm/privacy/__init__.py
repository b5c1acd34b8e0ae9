"""Detect personally identifiable information (PII) and the terms that reveal it."""
