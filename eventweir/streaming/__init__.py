"""Structured Streaming jobs. Each keeps its progress and state in a checkpoint folder and can be restarted."""
