"""Loading the chain tables against their declared schemas.

Every table is read with its declared column names and types. A missing
column, or a column whose type cannot be read as the declared one, stops the
load. Rows are then checked: columns the table always fills must not be
NULL, addresses must be 20 bytes, hashes 32 bytes and token ids decimal
digits. Addresses and hashes supplied as hex text (``0x`` optional, any case)
are read as the same bytes.

Each table is written once, with its rows split by validity into two
partitions; the valid part is published under the table's name and the
invalid rows are also copied, with the table name, to a quarantine table.
Nothing is dropped or deduplicated beyond that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintscope.functions import hex_to_binary
from mintscope.session import table_path, use_utc
from mintscope.sources.tables import REQUIRED, SCHEMAS

ADDRESS_NAMES = frozenset({"sender", "recipient", "buyer", "seller", "collection", "currency",
                           "pool", "currency_contract", "nft_contract", "asset_recipient"})
HASH_NAMES = frozenset({"hash", "tx_hash"})
TOKEN_ID_NAMES = frozenset({"token_id", "nft_token_id"})


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds one of an unreadable type."""


def is_address(name: str) -> bool:
    return name in ADDRESS_NAMES or name.endswith("address")


def _readable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    if isinstance(target, T.BinaryType):
        return isinstance(source, T.StringType)
    if isinstance(target, (T.LongType, T.IntegerType, T.DecimalType)):
        return isinstance(source, numeric)
    if isinstance(target, T.DoubleType):
        return isinstance(source, numeric + (T.FloatType, T.DoubleType))
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return _readable(source.elementType, target.elementType)
    return False


def conform(df: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """The table in its declared schema, and a column that is true for valid
    rows. Raises ``SchemaMismatch`` on a missing or unreadable column."""
    declared = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    cols, checks = [], []
    for field in declared.fields:
        src = present[field.name]
        if not _readable(src, field.dataType):
            raise SchemaMismatch(f"{name}.{field.name}: cannot read {src.simpleString()} "
                                 f"as {field.dataType.simpleString()}")
        raw = F.col(field.name)
        if isinstance(field.dataType, T.BinaryType) and isinstance(src, T.StringType):
            value = hex_to_binary(raw)
            # Text that is not hex would silently become NULL.
            checks.append(raw.isNull() | value.isNotNull())
        else:
            # A value that does not fit becomes NULL, and its row invalid.
            value = raw if src == field.dataType else raw.try_cast(field.dataType)
            if src != field.dataType:
                checks.append(raw.isNull() | value.isNotNull())
        cols.append(value.alias(field.name))
        if field.name in REQUIRED[name]:
            checks.append(value.isNotNull())
        if isinstance(field.dataType, T.BinaryType) and is_address(field.name):
            checks.append(value.isNull() | (F.length(value) == 20))
        elif isinstance(field.dataType, T.BinaryType) and field.name in HASH_NAMES:
            checks.append(value.isNull() | (F.length(value) == 32))
        elif field.name in TOKEN_ID_NAMES:
            checks.append(value.isNull() | value.rlike(r"^[0-9]+\z"))
    valid = reduce(lambda a, b: a & b, checks, F.lit(True))
    return df.select(*cols, F.coalesce(valid, F.lit(False)).alias("row_valid")), valid


def load_chain_table(spark: SparkSession, root: str, name: str, storage_source: str | None = None) -> DataFrame:
    """Validate one table, write it split by validity, publish its valid rows
    under ``name`` and return the written table (with ``row_valid``)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    checked, _ = conform(df, name)
    path = table_path(spark, f"loaded/{name}", storage_source or root)
    checked.write.mode("overwrite").partitionBy("row_valid").parquet(path)
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField("row_valid", T.BooleanType())])
    written = spark.read.schema(schema).parquet(path)
    written.where(F.col("row_valid")).drop("row_valid").createOrReplaceTempView(name)
    return written


def load_chain_tables(spark: SparkSession, root: str, tables=tuple(SCHEMAS)) -> DataFrame:
    """Load every chain table in ``root``: publish each one's valid rows under
    its name, copy invalid rows to the ``quarantine`` table, and return per
    table the rows read, valid and invalid."""
    use_utc(spark)
    # Check every schema before writing anything.
    frames = {}
    for name in tables:
        conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)
    for name in tables:
        frames[name] = load_chain_table(spark, root, name)
    invalid = [w.where(~F.col("row_valid")).drop("row_valid")
               .select(F.lit(name).alias("table_name"),
                       F.to_json(F.struct(*[F.hex(c).alias(c) if isinstance(w.schema[c].dataType, T.BinaryType)
                                            else F.col(c) for c in SCHEMAS[name].fieldNames()])).alias("row"))
               for name, w in frames.items()]
    quarantine_path = table_path(spark, "loaded/_quarantine", root)
    reduce(DataFrame.unionByName, invalid).write.mode("overwrite").partitionBy("table_name") \
        .parquet(quarantine_path)
    spark.read.schema("row string, table_name string").parquet(quarantine_path) \
        .createOrReplaceTempView("quarantine")
    counts = [w.groupBy().agg(F.count(F.lit(1)).alias("rows_read"),
                              F.count(F.when(F.col("row_valid"), 1)).alias("rows_valid"))
              .select(F.lit(name).alias("table_name"), "rows_read", "rows_valid")
              for name, w in frames.items()]
    out = reduce(DataFrame.unionByName, counts)
    return out.select("table_name", F.col("rows_read").cast("bigint"), F.col("rows_valid").cast("bigint"),
                      (F.col("rows_read") - F.col("rows_valid")).cast("bigint").alias("rows_invalid"))
