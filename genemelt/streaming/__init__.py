"""Structured Streaming jobs for incoming matrix files and the cell feed."""
