"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table (many-to-one) on a potentially skewed key.

    No broadcast is forced. Adaptive query execution (AQE) broadcasts the lookup if it is small at
    runtime, and otherwise splits skewed partitions across tasks. AQE only splits a join whose
    shuffles are not shared with an upstream or downstream aggregation, so a hash of the key is added
    to the join keys to prevent that reuse. Key types must match on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hashed_facts, hashed_lookup = (
        df.withColumn("_hash", F.hash(*join_keys)) for df in (facts, lookup)
    )
    return hashed_facts.join(hashed_lookup, ["_hash", *join_keys], how).drop("_hash")
