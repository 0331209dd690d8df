"""Expressions shared by the operators. All of them run inside the JVM.

Most are built as Spark SQL strings. This keeps formulas readable and passes each one to Spark
in a single call, whereas chaining `Column` operators costs several calls per term.
"""
