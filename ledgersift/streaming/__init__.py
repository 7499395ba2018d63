"""Incremental jobs on Structured Streaming.

Each job processes the available data and stops, or keeps running if given a trigger interval. Its
checkpoint is stored next to its tables, so a restart resumes where it left off.
"""
