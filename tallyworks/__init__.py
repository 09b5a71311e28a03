"""PySpark business reports over large, dirty, skewed tables.

``plans`` contains the reports, ``jobs`` the restartable jobs that persist their results and
``streaming`` the reports updated incrementally from a stream. All three are built from the
schema-independent ``operators`` and column ``functions``, and do their I/O through ``sources``.
"""

__version__ = "0.1.0"
