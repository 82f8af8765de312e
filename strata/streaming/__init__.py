"""Continuous ingestion of delivered feed lines with Structured Streaming."""

__all__ = []
