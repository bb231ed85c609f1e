"""Batch job entry points. Each takes inputs and output paths, applies operators and writes the result."""
