"""Ingest wide source matrices into the long table."""
