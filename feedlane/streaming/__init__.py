"""Structured Streaming jobs over the three message streams.

``source`` reads stream records, ``decode`` turns payloads into typed rows,
``sinks`` appends to or maintains durable tables with checkpoints, and
``jobs`` holds the stream cleaners and live metrics.  The cleaners reuse the
batch cleaners of ``feedlane.plans.cleaning`` with the stream profile.
"""
