"""Structured Streaming: the topic source, running reports, per-batch reports and query control."""
