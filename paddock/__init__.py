"""paddock: Spark-native landing, cleaning, enrichment and reporting of fan-engagement events.

The library is a set of ``Column -> Column`` helpers (``paddock.functions``),
readers and writers (``paddock.sources``), ``DataFrame -> DataFrame`` operators
(``paddock.operators``), named reports and jobs over a folder of tables
(``paddock.plans``) and Structured Streaming jobs (``paddock.streaming``).
"""

__version__ = "0.1.0"
