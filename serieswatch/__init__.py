"""serieswatch: anomaly detection over many time series at once, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that treats each key
(one or more columns) as an independent, ordered series.  Detectors add a
``score`` and an ``is_anomaly`` column; evaluation operators compare flags or
scores with labels; model operators (Holt-Winters, isolation forest) return
their fitted models as tables that can be saved as Parquet.

Long series are split into ordered parts so that no single task has to hold a
whole hot series (see :mod:`serieswatch.operators.ordering`).
"""

__version__ = "0.1.0"
