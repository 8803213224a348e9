"""Streaming jobs that keep the target in sync while the legacy system is still running.

Each job starts a query that checkpoints to its output directory. Restarting with the same output resumes
from that checkpoint. No job uses a watermark, because late billing data must never be dropped.
"""
