"""Reusable DataFrame operators: numbering, newest rows, top-k, as-of lookups, pairs, merges, graphs, medians."""
