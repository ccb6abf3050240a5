"""Approximate queries on small mergeable sketches, for when exact computation is too expensive."""
