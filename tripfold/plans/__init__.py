"""Booking, payment, quality, profiling, ingestion and incremental jobs."""
