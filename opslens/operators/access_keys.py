"""Ownership and usage reports for an account's access keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from opslens.functions.times import has_valid_log_time, log_date
from opslens.functions.web import query_parameter
from opslens.operators.joins import lookup_join


def access_key_owners(
    users: DataFrame, keys: DataFrame, key_id: str | None = None
) -> DataFrame:
    """Return the owner of each key, or only of ``key_id``. Keys of unknown users are excluded."""
    if key_id is not None:
        keys = keys.where(col("access_key_id") == key_id)
    owned_keys = lookup_join(keys, users.select("user_name"), "user_name", "left_semi")
    return owned_keys.select("access_key_id", "user_name")


def access_key_usage(
    keys: DataFrame, log: DataFrame, query_param: str = "KeyId"
) -> DataFrame:
    """Join keys in signed URLs to the account's keys and label each used, unused or unknown."""
    usage = (
        log.where(col("uri").contains(f"{query_param}="))
        .groupBy(query_parameter("uri", query_param).alias("access_key_id"))
        .agg(
            count("*").alias("requests"),
            count_distinct("source_ip").alias("source_ips"),
            F.max(when(has_valid_log_time(), log_date())).alias("last_used"),
        )
        .where(col("access_key_id").isNotNull())
    )
    known_keys = keys.select("access_key_id", "user_name", lit(True).alias("known"))
    usage_status = (
        when(col("known").isNull(), "unknown")
        .when(col("requests") == 0, "unused")
        .otherwise("used")
    )
    joined = known_keys.join(usage, "access_key_id", "full").fillna(0)
    return joined.withColumn("verdict", usage_status).drop("known")
