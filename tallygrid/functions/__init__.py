"""Row-level expression builders and UDFs.

Most functions take SQL expression strings (including plain column names) and return another.
Strings compose in ``selectExpr``, ``where`` and ``expr``, reach the JVM in a single call regardless
of expression size, and run there as generated code.

Functions that iterate over polygon vertices are Arrow UDFs instead. Spark interprets higher-order
array functions, which makes them several times slower than NumPy on an Arrow batch.
"""
