"""Structured Streaming loads of landing folders, restartable from a checkpoint."""
