"""Data sources and sinks: drop folders, the topic, stored tables and exports."""
