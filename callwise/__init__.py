"""callwise: Spark-native jobs for a term-deposit call campaign classifier.

The package ingests raw call-record exports, validates the call table against
a column contract, profiles it, prepares and rebalances training data, trains
and compares MLlib classifiers, scores tables and request streams, and watches
the served model for drift and performance loss.  Every job is a DataFrame
plan; only fitted models and per-column summaries ever reach the driver.
"""

import sys

from pyspark import cloudpickle

# Ship the package's Python functions (pandas UDFs, grouped-map functions) to
# executors by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
