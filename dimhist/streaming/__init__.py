"""Structured Streaming jobs that incrementally update tables as files arrive.

Dimension records can arrive arbitrarily late, so no watermark can be set and Spark's state store would
grow without bound. These jobs keep their state in their own output tables instead and run the batch
operators on each micro-batch, with the same handling of skewed keys.
"""
