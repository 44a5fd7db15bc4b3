"""Profile cardiac exams, train and compare two classifiers, and score new forms, all on Spark."""

import sys

from pyspark import cloudpickle

from cardiosift.errors import InputError
from cardiosift.study import CARDIAC, Feature, Rule, Study

__all__ = ["CARDIAC", "Feature", "InputError", "Rule", "Study"]

# Serialize the few executor-side functions by value, so executors need NumPy and
# Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
