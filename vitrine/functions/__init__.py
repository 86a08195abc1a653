"""Column expressions shared by the jobs: prices, text rules, masks, labels.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation rather than in Python.
"""
