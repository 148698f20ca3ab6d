"""Turn a raw text corpus into training data for language models.

The operators take a table of documents with ``doc_id`` and ``text``; some also require ``source``.
They treat every row as a document and null text as empty. Additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
