"""Structured Streaming jobs over daily log files landing in a folder.

Every job reads new files with the file source (``maxFilesPerTrigger`` files
per micro-batch), keeps its progress in a checkpoint folder and writes to
warehouse tables so that a stopped job restarts where it left off. Jobs run
with ``trigger(availableNow=True)``: they process every file present and
stop; scheduling them again picks up files that arrived since.
"""
