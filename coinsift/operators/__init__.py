"""Transformations from DataFrames to DataFrames.

Most only build a plan. On large inputs some run a step when they are called: they look for hot
keys, or write an intermediate result to the shared folder.
"""
