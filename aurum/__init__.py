"""aurum: daily precious-metal price tables on Spark.

From a table of raw market quotes for any number of instruments the library
reduces intraday and repeated quotes to daily closes, fills non-trading days,
converts USD per troy ounce to SAR per gram at several purities, refreshes
stored history incrementally and publishes daily, monthly and yearly tables,
together with data-quality reports and dashboard measures.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, keyed by ``symbol`` so one job covers every series.
"""

__version__ = "0.1.0"
