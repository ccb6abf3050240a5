"""Graph algorithms and their application to mentions and hashtags."""
