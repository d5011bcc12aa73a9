"""Jobs: read the exports, run operators, write and return results.

``bloomstar.plans.jobs`` holds one function per named query, each taking a
session and the folder holding the exports; ``batch`` and ``intake`` hold the
jobs that write tables.
"""
