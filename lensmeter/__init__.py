"""lensmeter: batch and streaming analytics for optical-lens production, on Spark.

Optical laboratories report every lens job they make.  This package decodes
and validates those reports, keeps an append-only job history, counts jobs
by lens power, refractive index and laboratory, merges historical and live
counts into one consistent total, and produces production series, shares,
leaderboards and metric exports.  Every computation is a Spark DataFrame or
Structured Streaming plan.
"""

__version__ = "0.1.0"
