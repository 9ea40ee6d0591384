"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator; ``queries`` applies them to the tables of a folder. The rest of
the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
