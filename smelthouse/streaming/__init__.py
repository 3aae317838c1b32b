"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job returns a ``DataStreamWriter``; the caller sets the trigger and starts it. No job uses a watermark:
late records are always processed, and a single far-future date must not cause other records to be dropped.
"""
