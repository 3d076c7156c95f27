"""Structured Streaming jobs.

Results don't depend on arrival order, batch sizes or restarts. Corrections and redeliveries can
arrive arbitrarily late, so no job uses a watermark, and every write is idempotent. A job's
checkpoint and tables must be kept or deleted together.
"""
