"""Spark jobs for fraud analytics, model monitoring and service telemetry.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``sources``
reads and writes tables, ``plans`` and ``streaming`` combine them into batch and streaming jobs, and
``queries`` runs each job on a directory of input tables.
"""

__version__ = "0.1.0"
