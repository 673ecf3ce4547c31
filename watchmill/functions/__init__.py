"""Column expressions for parsing dirty text.

They use only built-in functions, return null for invalid input instead of raising, and are independent of the
session time zone and ANSI mode.
"""
