"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a string `text` column. Unless
documented otherwise, they return one row per input row, with all input columns plus their output
columns. An output column replaces any input column of the same name; no other names are reserved.
Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
