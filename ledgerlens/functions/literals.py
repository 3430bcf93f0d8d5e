"""Convert small Python collections to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal without a JVM call per element. Pass struct elements as dicts."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
