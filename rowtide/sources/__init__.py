"""Data sources and sinks: datasets, topics, transactional tables and databases."""
