"""Readers and writers for the port feeds and the stored tables."""
