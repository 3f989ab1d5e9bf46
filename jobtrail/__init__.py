"""Spark jobs that analyze records produced by Spark REST gateway clients.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` handles I/O, ``stores`` and ``streaming`` keep tables up to date, and ``plans`` combines
them into jobs that read a directory of recorded tables.
"""

__version__ = "0.1.0"
