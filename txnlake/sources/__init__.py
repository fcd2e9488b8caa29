"""Data sources and sinks: topics, lake layers and the shared workspace."""
