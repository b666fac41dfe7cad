"""Structured Streaming jobs that incrementally update tables as readings and downloads arrive.

Readings can arrive months late and must never be dropped, so no job sets a watermark. Every job
takes a streaming DataFrame, an output root and a checkpoint directory; the two directories must
be used as a pair. Results are independent of batch boundaries, arrival order, restarts and
replayed batches.
"""
