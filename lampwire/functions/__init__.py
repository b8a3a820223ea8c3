"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` and runs inside whole-stage code
generation or, for the higher-order functions, in the JVM's interpreted
expression evaluator -- never in Python.
"""
