"""textflow: multilingual text ingest, storage and classification on Spark.

Functions here are plain ``DataFrame -> DataFrame`` transformations that work on batch
and streaming DataFrames alike; jobs in ``textflow.plans`` and ``textflow.streaming``
compose them over folders of input tables.
"""

import sys

from pyspark import cloudpickle

# Python code that runs on executors (pandas UDFs, mapInPandas, data sources) is shipped
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
