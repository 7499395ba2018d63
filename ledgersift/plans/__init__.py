"""Batch jobs, grouped by domain.

The modules in each package contain DataFrame transformations and the jobs that publish their
results. ``queries`` binds them to a directory of source tables, and ``sql`` specifies the expected
result of each query.
"""
