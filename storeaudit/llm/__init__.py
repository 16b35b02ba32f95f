"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator: a general DataFrame-to-DataFrame interface, and
under it a function of ``(spark, root)`` that runs it on the tables of a folder.
Per-row work that SQL cannot express runs in Arrow batches inside tasks; Spark
partitions, shuffles and aggregates everything that grows with the data.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
