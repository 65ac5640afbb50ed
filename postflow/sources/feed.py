"""Raw listener lines: classify each line and lift post fields out of it.

A landed line is one raw message. It is parsed once into a ``variant``; type
checks and field reads are then cheap lookups on the parsed value.

Kinds, first that applies:

* ``post``   -- a JSON object with an ``id``, a string ``text`` and a ``user`` object;
* ``limit``  -- an object with a ``limit`` key (a rate-limit notice);
* ``delete`` -- an object with a ``delete`` key (a deletion notice);
* ``invalid`` -- everything else: other objects, truncated or non-JSON text, empty lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.schemas import EXTENDED_DDL, PLACE_DDL, USER_DDL


def parsed(line: Column) -> Column:
    """The line parsed as a variant; NULL when it is not one JSON value.

    The parser ignores what follows a value. Inside a list and inside an object, such
    a rest breaks the syntax or makes a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    return F.when(held.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull(),
                  F.variant_get(listed, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def type_at(v: Column, path: str) -> Column:
    """Variant type name at ``path`` ('STRING', 'OBJECT<...>', 'VOID' for JSON null), NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def has_key(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def is_post(v: Column) -> Column:
    return F.coalesce(
        (type_at(v, "$.text") == "STRING")
        & F.startswith(type_at(v, "$.user"), F.lit("OBJECT"))
        & has_key(v, "$.id"), F.lit(False))


def line_kind(v: Column) -> Column:
    obj = is_object(v)
    return (F.when(is_post(v), "post")
            .when(obj & has_key(v, "$.limit"), "limit")
            .when(obj & has_key(v, "$.delete"), "delete")
            .otherwise("invalid"))


def post_fields(v: Column) -> list[Column]:
    """The archive's post fields read from a parsed post line."""
    g = F.try_variant_get
    return [
        g(v, "$.id", "bigint").alias("id"),
        g(v, "$.created_at", "string").alias("created_at"),
        g(v, "$.text", "string").alias("text"),
        g(v, "$.lang", "string").alias("lang"),
        g(v, "$.retweet_count", "bigint").alias("retweet_count"),
        g(v, "$.favorite_count", "bigint").alias("favorite_count"),
        g(v, "$.extended_tweet", EXTENDED_DDL).alias("extended_tweet"),
        g(v, "$.user", USER_DDL).alias("user"),
        g(v, "$.place", PLACE_DDL).alias("place"),
        g(v, "$.timestamp_ms", "string").alias("timestamp_ms"),
    ]


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (parsed line) and ``kind`` to a table of raw lines."""
    return lines.withColumn("_v", parsed(F.col(line_col))).withColumn("kind", line_kind(F.col("_v")))


def post_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the post lines, with their fields lifted into columns.

    ``keep`` lists columns of ``lines`` carried along (default: all but ``line``).
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    c = classify_lines(lines)
    return c.where(F.col("kind") == "post").select(*keep, *post_fields(F.col("_v")))


def full_text(df_text: Column, extended: Column) -> Column:
    """The long text when present, else the short one."""
    return F.coalesce(extended.getField("full_text"), df_text)


def deleted_ids(lines: DataFrame) -> DataFrame:
    """Ids named by deletion notices ``{"delete": {"status": {"id": ...}}}``."""
    c = classify_lines(lines).where("kind = 'delete'")
    return (c.select(F.try_variant_get(F.col("_v"), "$.delete.status.id", "bigint").alias("id"))
            .where("id IS NOT NULL"))
