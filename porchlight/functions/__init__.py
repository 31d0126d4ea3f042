"""Row-level column expressions that are evaluated entirely in the JVM.

Inputs are column names or SQL expression strings. Building an expression takes many Py4J calls and a stream
needs the same expressions for every micro-batch, so the larger ones are built once and cached.
"""
