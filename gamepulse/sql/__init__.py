"""Saved Spark SQL query texts, run by ``gamepulse.sources.saved``."""
