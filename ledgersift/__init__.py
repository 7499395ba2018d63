"""Anti-money-laundering data jobs for Apache Spark.

Layers in dependency order, lowest first: ``functions`` (column expressions), ``operators``
(DataFrame building blocks), ``sources`` (readers and writers), ``plans`` (batch jobs) and
``streaming`` (incremental jobs).
"""

__version__ = "0.1.0"
