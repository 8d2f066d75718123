"""Preparation of language-model training text: scoring, deduplication, mixing, packing.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns). Functions that run in Python workers travel with
the job, so executors need pyarrow, numpy and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
