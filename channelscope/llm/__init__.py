"""Corpus preparation for language-model training data.

Deduplication, language identification, web-archive writing, language-model
scoring, mixing, benchmark decontamination, toxicity and personal-data
detection over a ``documents`` table.  :mod:`channelscope.llm.jobs` has one
function per job.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
