"""Streaming jobs that update tables incrementally as source files arrive.

No job uses a watermark, because the warehouse must accept arbitrarily late data. Results are the same
regardless of row order, micro-batch boundaries or the number of restarts.
"""
