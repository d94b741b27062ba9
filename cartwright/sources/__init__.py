"""Readers and writers: raw feeds, CSV, landed JSON batches, versioned tables."""
