"""featurelab: feature engineering, data profiling and model training on Spark.

The library turns raw tables into model-ready data and fitted models:

* ``sources``   readers with declared schemas, validation and quarantine
* ``functions`` Column expressions shared by the operators (missing values,
                number parsing, tokenisation, trading rules)
* ``operators`` DataFrame -> DataFrame building blocks (ordered series,
                trading labels, profiling, text, encoding, models)
* ``plans``     the named queries and the end-to-end jobs built from them
* ``streaming`` Structured Streaming versions of the ingestion and scoring jobs

Every operator is lazy and returns a DataFrame, so it composes with
``DataFrame.transform`` and leaves physical planning to Catalyst.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to executors (pandas UDF bodies) are serialised together
# with the featurelab code they call, so executors need not have the package
# installed. A cluster that ships it with --py-files works the same way.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
