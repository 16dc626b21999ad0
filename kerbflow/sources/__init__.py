"""Readers that parse feeds, map layers, weather records and router responses into typed tables."""
