"""Operators that prepare text for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
returns one row per input row, including duplicates, and adds its result as new columns. These
replace input columns of the same name, and all other columns pass through. Null text is treated
as empty, and empty input produces an empty result.

Intermediate tables are written to ``spark.checkpoint.dir`` so that they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
