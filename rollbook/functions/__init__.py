"""Expressions shared by the operators. All of them run inside the JVM.

Most are Spark SQL fragments built from column names and library constants. Caller-supplied values
are passed as literal columns and never interpolated into SQL strings.
"""
