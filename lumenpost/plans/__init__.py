"""Queries and jobs, each a function of (spark, root) over the stored tables under ``root``."""
