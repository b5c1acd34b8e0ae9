"""Byte-level byte-pair encoding (BPE) with a pretrained vocabulary."""
