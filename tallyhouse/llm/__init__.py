"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, an operator reads the columns `doc_id` (an integer) and `text`, ignores
all others, and returns an empty result for empty input. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
