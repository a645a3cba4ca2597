"""Structured Streaming jobs over landed files: incremental curation and stateful queries."""
