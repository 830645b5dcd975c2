"""Readers with declared schemas, the synthetic demand source, and writers."""
