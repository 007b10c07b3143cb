"""Batch operators: views, merges, rankings, monitoring and audits over typed jobs."""
