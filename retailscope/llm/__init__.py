"""Jobs that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage, so it can be left out of
an installation that only needs the customer reports.
"""

import sys

from pyspark import cloudpickle

# Ship this subpackage's code with the tasks, so that workers need no installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
