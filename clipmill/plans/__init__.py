"""Batch jobs that load items from a completed crawl into the star schema."""
