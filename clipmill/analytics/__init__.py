"""Reports on videos, authors, hashtags and content, computed without approximation."""
