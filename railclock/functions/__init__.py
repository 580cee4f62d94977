"""Column expressions that run in the JVM and are independent of the session time zone.

An argument of type ``str`` is a column name or a SQL expression.
"""
