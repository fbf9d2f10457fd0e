"""Streaming jobs. Each is built by a function that returns a restartable ``StreamJob``."""
