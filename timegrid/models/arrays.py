"""Pass small arrays of model parameters to Spark as literals."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: np.ndarray) -> Column:
    """Return a vector or matrix of finite numbers as a single constant column.

    ``F.lit`` would send each element to the JVM separately and trigger code generation for every new set of values.
    """
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.astype(float).tolist())), data_type)
