"""Batch entry points. Each reads tables, applies operators and saves results, and is safe to rerun."""
