"""Generic DataFrame operators, independent of approval and certificate logic.

All operators assume that keys may be heavily skewed.
"""
