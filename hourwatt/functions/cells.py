"""Fixed log-scale bucketing, for histograms with a bounded number of buckets regardless of the value range."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, rint, signum

BUCKETS_PER_LOG_UNIT = 512


def log_bucket(value: Column) -> Column:
    """Return the value's bucket index. Buckets are about 0.2% wide, and the index increases with the value."""
    return rint(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT).cast("int")


def log_bucket_array(values: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``log_bucket``, for use inside tasks."""
    return np.rint(np.sign(values) * np.log1p(np.abs(values)) * BUCKETS_PER_LOG_UNIT)
