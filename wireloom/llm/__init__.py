"""Text preprocessing for language model training: filtering, deduplication, decontamination, formatting and packing.

Given empty input, every operator returns an empty result with its usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
