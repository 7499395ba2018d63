"""Reusable DataFrame operators that have no built-in Spark equivalent.

All of them assume that keys may be heavily skewed.
"""
