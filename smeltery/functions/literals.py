"""Literals for nested data types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal.

    Spark passes the literal to generated code as an object reference, so a loop that changes only
    the value reuses the code compiled in its first iteration.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
