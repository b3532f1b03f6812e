"""orderlens: Spark analytics for a restaurant loyalty scheme and a pizza delivery service.

The package is a set of lazy ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions. Raw tables are messy (three spellings of "missing", units inside
numbers, id lists typed as text), so every analysis starts from the parsing rules in
``orderlens.functions`` and the typed readers in ``orderlens.sources``.

Modules:

- ``sources``: declared schemas, typed readers, catalog loads and atomic table replacement.
- ``functions``: column expressions for cleaning (missing values, id lists, measures, times).
- ``operators``: reusable relational building blocks (top rows, ties).
- ``plans``: the analyses, one module per subject.
- ``streaming``: incremental versions of the live reports.
- ``jobs``: each analysis as a function of ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
