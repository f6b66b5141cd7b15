"""Strict JSON record validation and typed extraction, in the JVM.

A text is accepted as a record only if it is exactly one JSON object under
RFC 8259: no single quotes, trailing commas, comments, NaN, or text after the
object. ``try_parse_json`` enforces the grammar of the value itself; two
wrapped parses reject trailing text: ``[text]`` must hold exactly one element
and ``{"k": text}`` must parse, and no trailing text survives both.

Field types are checked on the parsed VARIANT with ``schema_of_variant``, so
a number in a string field or a fraction in an integer field is caught,
which a schema-driven JSON reader would silently coerce. Of a name that an
object repeats, the last value counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field kinds, the VARIANT types each accepts (VOID is a JSON null) and the column type each gives.
KINDS = {
    "string": ("VOID|STRING", "string"),
    "integer": ("VOID|BIGINT", "bigint"),
    "number": (r"VOID|BIGINT|DOUBLE|DECIMAL\(.*\)", "double"),
    "string_array": ("VOID|ARRAY<STRING>|ARRAY<VOID>", "array<string>"),
}


def _member(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; null when absent."""
    return F.call_function("variant_get", v, F.lit(path))


def is_strict_object(parses: Column) -> Column:
    """True when the text behind ``parses`` is exactly one JSON object and nothing else."""
    return F.coalesce(
        F.schema_of_variant(parses["value"]).startswith("OBJECT<")
        & parses["in_array"].isNotNull()
        & _member(parses["in_array"], "$[1]").isNull()
        & parses["in_object"].isNotNull(),
        F.lit(False),
    )


def type_ok(v: Column, field: str, kind: str) -> Column:
    """True when the field is absent, null, or of the kind's JSON type."""
    found = F.coalesce(F.schema_of_variant(_member(v, f"$.{field}")), F.lit("VOID"))
    return found.rlike(f"^({KINDS[kind][0]})$")


def parse_records(df: DataFrame, text_col: str, fields: Mapping[str, str], key_field: str, missing_reason: str) -> DataFrame:
    """Add a ``record`` column: the typed fields, and as ``reason`` the first failing rule.

    The reason is ``malformed``, ``wrong_type``, ``missing_reason`` for a null
    or empty ``key_field``, or null for a good record. Values are taken as
    written: JSON null and absent fields give null, strings come out unescaped.

    The parses are bound to a lambda's variable, so a text is parsed once for
    all rules and fields. The session's ``spark.sql.variant.allowDuplicateKeys``
    is switched on, as strict JSON may repeat a name.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    parses = F.struct(
        F.try_parse_json(text).alias("value"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("in_array"),
        F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).alias("in_object"))

    def check(p: Column) -> Column:
        v = p["value"]
        types_ok = reduce(and_, [type_ok(v, field, kind) for field, kind in fields.items()])
        key = F.try_variant_get(v, f"$.{key_field}", "string")
        reason = (F.when(~is_strict_object(p), "malformed").when(~types_ok, "wrong_type")
                  .when(key.isNull() | (key == ""), missing_reason))
        return F.struct(reason.alias("reason"), *[F.try_variant_get(v, f"$.{field}", KINDS[kind][1]).alias(field)
                                                  for field, kind in fields.items()])

    return df.withColumn("record", F.transform(F.array(parses), check)[0])
