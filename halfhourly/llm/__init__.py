"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
