"""Row-level functions and expression builders.

Most functions here take and return Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where`` and the named SQL functions available to analysts.
"""
