"""Business logic implemented as DataFrame transformations.

Operators are independent of storage paths. Results are unordered unless documented otherwise; ranked results
expose the rank in a `place` column.
"""
