"""Structured Streaming jobs: landing, live dashboards and alerts.

Every job reads a streaming DataFrame, so the same code runs on a file
landing folder, a message bus or a replay of a historical table.  Sinks are
checkpointed: a restarted query resumes from its last committed batch and
never writes a batch twice.
"""
