"""Build reports, forecasts and predictions from raw tables with Apache Spark.

``functions``  column expressions
``sources``    input readers and output writers
``operators``  table-agnostic DataFrame transformations
``models``     model training and scoring
``plans``      the retail and passenger jobs, composed from the layers above
``streaming``  jobs that incrementally update their results as data arrives
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
