"""Readers: export files as numbered lines, topics as key/value records."""
