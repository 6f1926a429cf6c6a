"""Structured Streaming jobs that incrementally update tables as data arrives.

No job uses a watermark: baskets arrive weeks late, and a late line must update its week instead of
being dropped. Every job can be stopped at any point and resumes from its checkpoint without losing
or duplicating rows. By default a job processes the available data and stops; pass an `interval` to
keep it running.
"""
