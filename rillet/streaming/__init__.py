"""Micro-batch sinks and streaming drivers.

Sinks are idempotent per micro-batch: a batch that is replayed after a
failure overwrites exactly what its first attempt wrote, so a restart from the
checkpoint neither loses nor repeats rows.
"""
