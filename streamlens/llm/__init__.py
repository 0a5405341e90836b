"""Operators for language-model training data: scoring, de-duplication, extraction, tokens, packing.

Every operator takes a DataFrame and returns one.  Functions named after a table job take
``(spark, tables_dir)`` and apply an operator to a whole table.
"""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with the tasks, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
