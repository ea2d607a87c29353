"""Column expressions shared by the store's jobs.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation and serve batch and streaming alike.
"""
