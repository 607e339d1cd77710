"""Structured Streaming forms of the jobs, with checkpointed progress and committed results as state."""
