"""Operators that prepare text corpora for language-model training.

Near-duplicate search, repeated passages, page text extraction, conversation
rendering, benchmark overlap, secrets, toxicity, language and source mixing.
Each module holds one operator with its own parameters, and the job of
``(spark, data_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
