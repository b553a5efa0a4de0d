"""Streaming ingestion, latest positions and live zone alerts."""
