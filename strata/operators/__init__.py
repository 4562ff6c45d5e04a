"""Generic DataFrame operators.

Each takes column names and constants as parameters and returns a lazy
DataFrame, so they compose with ``DataFrame.transform`` and leave the physical
plan to Catalyst.
"""
