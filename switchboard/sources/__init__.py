"""Readers: project tables, the message topic, switch files and dimension snapshots."""
