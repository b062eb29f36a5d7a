"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
