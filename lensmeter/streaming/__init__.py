"""Structured Streaming jobs: ETL, speed layer and live production views."""
