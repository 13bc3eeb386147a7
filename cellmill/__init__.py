"""Single-cell expression analysis and cell type classification on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the few numpy functions that run inside tasks ship with the job.
# Executors then need only numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
