"""Column expressions for parsing, casting and escaping values and generating keys.

Functions with the ``_sql`` suffix take and return SQL strings; see :mod:`treemill.functions.sql`
for the rationale.
"""
