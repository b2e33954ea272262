"""Compact summaries of the records: sketches with known error bounds, and a stratified sample."""
