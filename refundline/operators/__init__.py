"""Reusable DataFrame operators: joins, reductions, numbering, validation and state changes."""
