"""Structured Streaming jobs. Each job resumes from its checkpoint and returns the started query.

Quotes can arrive weeks late and must still be processed, so the jobs use no watermarks. They also avoid
state stores, which would grow unbounded without one. The result table serves as the state instead: each
micro-batch is merged into the partitions it affects.
"""
