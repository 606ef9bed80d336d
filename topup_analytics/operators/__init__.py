"""DataFrame operators: classify records, build facts, report, diagnose, track positions.

Each function takes and returns DataFrames and uses built-in expressions only,
so it runs the same on a batch frame and inside a streaming query.
"""
