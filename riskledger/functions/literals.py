"""Small lookup lists embedded as literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build a typed array literal. Pass struct elements as dictionaries.

    Uses JSON because ``lit`` would need one JVM call and one expression per element.
    """
    return from_json(lit(json.dumps(values, default=str)), ArrayType(element_type))
