"""Readers for stored job lines, staged batches, topic logs and legacy exports."""
