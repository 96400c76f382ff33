"""Structured Streaming jobs that update warehouse tables as records arrive.

No job sets a watermark: late data is never dropped, so results match those of a batch run.
"""
