"""Incremental landing of page envelopes with Structured Streaming."""
