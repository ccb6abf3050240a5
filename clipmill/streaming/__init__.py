"""Structured Streaming jobs. All resume from a checkpoint and tolerate a replayed batch."""
