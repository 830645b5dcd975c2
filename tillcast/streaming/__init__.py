"""Structured Streaming jobs: request scoring and the incremental daily rollup."""
