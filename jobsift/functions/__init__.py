"""Column functions and per-page parsing helpers."""
