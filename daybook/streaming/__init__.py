"""Structured Streaming versions of the jobs.

``every`` sets the trigger interval. Without it, a query processes all available input and stops.
If no ``as_of`` date is given, each micro-batch is evaluated as of its processing date.
"""
