"""Strict parsing of single-record JSON payloads against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from sideline.functions.columns import quote_identifier
from sideline.functions.numbers import first_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LEADING_WHITESPACE_PATTERN = r"\A[ \t\r\n]*+"


def parse_records(
    df: DataFrame, schema: StructType, payload_col: str = "payload"
) -> DataFrame:
    """Parse the top-level JSON fields of ``payload_col`` into columns and add ``reject_reason``.

    The reason is null for a strictly valid JSON object, and otherwise ``empty``, ``not_an_object``
    or ``malformed_json``. Numeric columns accept a JSON number or the first number in a string;
    string columns accept only strings. Any other value becomes null without rejecting the record.
    """
    payload = F.col(payload_col)
    fields_ddl = ", ".join(
        f"{quote_identifier(name)}: variant" for name in schema.names
    )
    # Spark stops parsing after the first value, so wrap the payload to force it to read all of it.
    envelope = F.from_json(
        F.concat(F.lit('{"records": ['), payload, F.lit("]}")),
        f"records array<struct<{fields_ddl}>>, damaged string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )
    # Spark keeps parsing after an error inside a field, and a payload may close the envelope early.
    needs_validation = F.isnotnull("_parsed.damaged") | payload.contains("]")
    is_valid = F.expr("array_size(_parsed.records) <=> 1") & (
        ~needs_validation | _is_well_formed(payload)
    )
    reject_reason = (
        F.when(
            payload.isNull() | payload.rlike(_LEADING_WHITESPACE_PATTERN + r"\z"),
            "empty",
        )
        .when(~payload.rlike(_LEADING_WHITESPACE_PATTERN + r"\{"), "not_an_object")
        .when(~is_valid, "malformed_json")
    )
    return (
        df.withColumn("_parsed", envelope)
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "_parsed", F.when(F.isnull("reject_reason"), F.get("_parsed.records", 0))
        )
        .withColumns(
            {field.name: _read(F.col("_parsed")[field.name], field) for field in schema}
        )
        .drop("_parsed")
    )


def _is_well_formed(payload: Column) -> Column:
    """Check that the payload is exactly one well-formed JSON object.

    Parsing with an empty struct schema avoids Spark's per-field error recovery. The second parse
    appends an element to detect payloads that close the array early, as their size would not change.
    """
    parsed, parsed_with_sentinel = (
        F.from_json(
            F.concat(F.lit("["), payload, F.lit(suffix)),
            "array<struct<>>",
            _STRICT_JSON_OPTIONS,
        )
        for suffix in ("]", ",{}]")
    )
    return F.array_size(parsed).eqNullSafe(1) & F.array_size(
        parsed_with_sentinel
    ).eqNullSafe(2)


def _read(variant: Column, field: StructField) -> Column:
    variant_type = F.schema_of_variant(variant)
    string_value = F.when(variant_type == "STRING", variant.cast("string"))
    if isinstance(field.dataType, StringType):
        return string_value
    if isinstance(field.dataType, NumericType):
        numeric_value = F.when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), variant.try_cast("double")
        )
        return F.coalesce(numeric_value, first_number(string_value)).try_cast(
            field.dataType
        )
    raise ValueError(
        f"Record members must be text or numeric, unlike {field.simpleString()}."
    )
