"""Operators that turn a document corpus into training data for a language model.

Nothing else in obsflow depends on this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
