"""Connectors: topics, the JSON lake, object zones and configuration tables."""
