"""Data sources and sinks: files, tables, shared scratch space and client memory."""
