"""Structured Streaming jobs that incrementally update output tables as files arrive.

Each job is a class with a root folder that holds its tables and its streaming checkpoint.
``writer`` returns the configured stream for the caller to trigger and start, and ``read`` returns
the current result. Late data is never dropped, and a restart neither loses nor duplicates rows.
"""
