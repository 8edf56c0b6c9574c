"""Readers and writers for input tables, feeds, start URL lists, queues and persisted tables."""
