"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
``doc_id`` may be of any orderable type. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import fluebook

# Pickle task functions by value so that executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(fluebook)
