"""tunestar: a Spark warehouse and analytics library for music listening data.

It loads the JSON activity log and song catalogue of a music streaming service
into typed staging tables, builds a star schema (song-play fact with user,
song, artist and time dimensions), checks it, and runs listening reports and
user, song and session analytics, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
