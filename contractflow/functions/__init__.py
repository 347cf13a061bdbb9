"""Scalar SQL expression builders.

They take and return Spark SQL strings, so one definition works in ``selectExpr``, lambda bodies and
``CREATE FUNCTION``, and a contract with dozens of columns becomes a single projection without thousands of Py4J calls.
"""
