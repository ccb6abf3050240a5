"""Health reports for crawlers and data loads."""
