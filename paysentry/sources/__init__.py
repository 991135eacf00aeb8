"""Schemas, message decoding and encoding, table readers and writers."""
