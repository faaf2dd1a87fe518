"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames (``doc_id``, ``text``
and whatever other columns there are); ``dispersa.llm.queries`` applies them
to a folder of tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# The code that runs inside tasks travels with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
