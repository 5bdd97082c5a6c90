"""Structured Streaming jobs over the live payment feed.

Their results do not depend on batch boundaries, arrival order or restarts.
"""
