"""DataFrame transformations for cleaning, profiling, KPIs and browsing.

Operators do not publish output, and they assume that keys may be heavily skewed.
"""
