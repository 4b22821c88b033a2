"""Ingest, maintain and analyse wide gene expression matrices as one long-format Spark table."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
