"""Convert Python values to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, data_type: str = "array<string>") -> Column:
    """Build a single array literal from a long list; ``lit`` would send each element separately."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
