"""Hash functions for partitioning and row fingerprinting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panewise.functions.columns import ColumnOrName, as_column


def java_string_hash(text: ColumnOrName) -> Column:
    """Compute Java's ``String.hashCode``, for keys that must match those of JVM producers.

    Spark's built-in hashes use different algorithms, so this calls the JVM through reflection.
    """
    hash_code = F.java_method(
        F.lit("java.util.Objects"), F.lit("hashCode"), as_column(text)
    )
    return F.when(as_column(text).isNotNull(), hash_code.cast("int"))


def partition_for(key: ColumnOrName, num_partitions: int) -> Column:
    """Return the output partition for a key, stable across jobs, batches and restarts.

    Records with a null key are distributed by their Spark partition ID to avoid skew.
    """
    key_hash = F.when(as_column(key).isNull(), F.spark_partition_id()).otherwise(
        F.xxhash64(key)
    )
    return F.pmod(key_hash, F.lit(num_partitions)).cast("int")


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    null_markers = [
        (
            F.to_json(field.name)
            if isinstance(field.dataType, ArrayType | StructType)
            else F.isnull(field.name)
        )
        for field in schema
    ]
    return F.xxhash64(*schema.names, *null_markers)
