"""Revenue analytics for A/B tests on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (readers and writers), ``plans`` (batch jobs that refresh stored tables), ``streaming``
(their streaming equivalents) and ``queries`` (predefined reports over a folder of input tables).
"""

__version__ = "0.1.0"
