"""Structured Streaming jobs that keep layers and metrics up to date and resume from checkpoints."""
