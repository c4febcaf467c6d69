"""Operators that prepare text for training language models, and their queries."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with the job, which then need no copy of it.
register_pickle_by_value(sys.modules[__name__])
