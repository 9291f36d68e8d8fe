"""Structured Streaming jobs: the medallion refinement, its restart and live monitors."""
