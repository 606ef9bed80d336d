"""Whole jobs of (session, data folder): batch reports, diagnostics, backfill, streams, sinks, resume."""
