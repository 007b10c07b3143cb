"""Column expressions: JSON decoding, prescription math, time buckets, text rendering."""
