"""Stable 60-bit ids computed from canonical JSON text of a key.

The id depends only on the key, so the same cuboid or cell key gets the same
id in every fill, population and rerun, and no id table has to be joined to
assign it.  The first 15 hex digits of the MD5 digest of the key's JSON text
are read as a non-negative bigint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*fields: Column) -> Column:
    text = F.to_json(F.struct(*fields))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def cuboid_id(bias_property: Column, properties: Column) -> Column:
    return stable_id(bias_property.cast("int").alias("b"), properties.cast("array<int>").alias("p"))


def key_id(properties: Column, bias_value: Column, dim_values: Column) -> Column:
    return stable_id(
        properties.cast("array<int>").alias("p"),
        bias_value.cast("bigint").alias("b"),
        dim_values.cast("array<string>").alias("v"),
    )
