"""Structured Streaming jobs.

Each job consumes a :class:`larder.streaming.feeds.Feed` and stores its results and checkpoint
under ``output``. When restarted with the same ``output``, it resumes where it stopped, without
losing or double-counting rows.
"""
