"""Structured Streaming jobs: watched export folders and topics, resumable via checkpoints."""
