"""Operators that prepare text for training language models.

Deduplication of passages, documents and vectors, language identification,
benchmark decontamination, URL, credential and personal-data screening, and
token encoding. ``jobs`` holds one job per operator over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Ship task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
