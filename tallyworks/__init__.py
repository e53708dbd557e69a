"""Data mining, discrete statistics, market data ingestion and warehouse maintenance on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and persisted tables, ``plans`` the batch jobs built from them and ``streaming`` the
streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
