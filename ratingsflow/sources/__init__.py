"""Readers and writers: raw file formats, declared schemas and versioned storage."""
