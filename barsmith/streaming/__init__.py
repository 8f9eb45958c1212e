"""Structured Streaming jobs built from the batch operators.

Every query has its own checkpoint, so it resumes where it stopped and a
restart writes nothing twice (file sinks commit through their metadata log).
Stream copies of a record (same ``seq``, same ``arrived_at``) are collapsed
with a watermark on ``arrived_at`` so the de-duplication state stays bounded.
"""
