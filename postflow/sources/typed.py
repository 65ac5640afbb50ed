"""Typed tables from JSON objects whose fields nobody declared."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType, VariantType

CASE_SENSITIVE = "spark.sql.caseSensitive"


def _storable(kind: DataType) -> DataType:
    """The type with variants in place of what files have no type for: fields that are always null or empty objects."""
    if isinstance(kind, NullType) or isinstance(kind, StructType) and not kind.fields:
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(_storable(kind.elementType))
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _storable(f.dataType)) for f in kind.fields])
    return kind


def merged_schema(objects: DataFrame, value: str) -> StructType:
    """One schema that holds every field of every object; fields of mixed types are variants."""
    found = objects.agg(F.schema_of_variant_agg(value)).first()[0]
    if found in (None, "VOID", "OBJECT<>"):
        return StructType([])
    # Names in back quotes may hold any text.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    return _storable(StructType.fromDDL(f"v {ddl}")["v"].dataType)


def write_typed(objects: DataFrame, value: str, keep: list[str], path: str) -> None:
    """Write the columns ``keep`` and, in ``record``, all fields of the variant column ``value`` with their types."""
    spark, schema = objects.sparkSession, merged_schema(objects, value)
    before = spark.conf.get(CASE_SENSITIVE)
    spark.conf.set(CASE_SENSITIVE, "true")  # JSON tells ``id`` from ``ID``
    try:
        record = F.col(value).cast(schema) if schema.fields else F.col(value)
        objects.select(*keep, record.alias("record")).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(CASE_SENSITIVE, before)


def json_type(value: Column) -> Column:
    """The JSON type of a variant; NULL for null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", None).when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(F.startswith(kind, F.lit("ARRAY")), "array").when(F.startswith(kind, F.lit("OBJECT")), "object")
            .otherwise("number"))


def field_report(objects: DataFrame, value: str, seen_at: str) -> DataFrame:
    """``path, types, n_lines, first_<seen_at>`` for every field at any depth of nested objects.

    ``path`` is a JSON Pointer. Every level of nesting is one pass over the objects found in the last.
    """
    def fields(level: DataFrame) -> DataFrame:
        name = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        return level.select("at", "path", F.explode(F.variant_get("v", "$", "map<string,variant>"))).select(
            "at", F.concat("path", F.lit("/"), name).alias("path"), F.col("value").alias("v"), json_type(F.col("value")).alias("type"))

    level = fields(objects.select(F.col(seen_at).alias("at"), F.lit("").alias("path"), F.col(value).alias("v")))
    found = None
    while found is None or not level.isEmpty():
        part = level.groupBy("path", "type").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"))
        found = part if found is None else found.unionByName(part)
        level = fields(level.where("type = 'object'"))
    return found.groupBy("path").agg(F.array_sort(F.collect_set("type")).alias("types"), F.sum("n").alias("n_lines"),
                                     F.min("at").alias(f"first_{seen_at}"))
