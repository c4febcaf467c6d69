"""quarry: analytics jobs on Spark, from raw tables to statistical results.

The package is organised by what a piece of code does:

* ``quarry.sources``   -- declared schemas, table readers and writers, CSV and corpus ingestion
* ``quarry.functions`` -- column expressions (cleaning, hashing, tokenising, safe statistics)
* ``quarry.operators`` -- reusable DataFrame-in, DataFrame-out operators
* ``quarry.models``    -- model fitting on Spark (Gram-matrix linear models, trees, imputation)
* ``quarry.plans``     -- end-to-end analyses, one function per job, taking ``(spark, tables_dir)``
* ``quarry.streaming`` -- Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with the job, which then need no copy of it.
register_pickle_by_value(sys.modules[__name__])

__version__ = "0.2.0"
