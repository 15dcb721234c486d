"""Restartable Structured Streaming jobs. Each takes a :class:`~gaugeline.streaming.job.Job` and its feeds."""
