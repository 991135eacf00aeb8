"""Decoding and encoding of topic messages.

Decoding is permissive and never drops a message: a NULL, empty or malformed
payload, or any JSON value that is not an object, yields a row whose decoded
fields are all NULL. A field of the wrong JSON type is NULL, except that a JSON
number in a text field keeps its literal text; a bare ``NaN`` is accepted as a
number. Text is kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions import finite_amount
from paysentry.sources.schemas import (
    ALERT_FIELDS,
    ALERT_SCHEMA,
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
)

# The decoder settings: keep partial records, accept NaN/Infinity tokens.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_NUMBER = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _decoded(value: Column, schema: T.StructType) -> Column:
    """A struct of ``schema``'s fields, each checked against its JSON type.

    The payload is read as the only element of an array, because the parser stops
    after the first value of a text and would accept anything behind it.
    """
    text = value.cast("string")
    untyped = T.ArrayType(T.StructType([T.StructField(f.name, T.VariantType()) for f in schema]))
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), untyped, _JSON_OPTIONS)
    return F.transform(F.when(F.size(values) == 1, values), lambda message: F.struct(*[
        _typed(message[f.name], text, f).alias(f.name) for f in schema]))[0]


def _typed(value: Column, payload: Column, field: T.StructField) -> Column:
    kind = F.schema_of_variant(value)
    if field.dataType != T.StringType():
        whole = isinstance(field.dataType, (T.IntegerType, T.LongType))
        wanted = kind == "BIGINT" if whole else kind.rlike(_NUMBER)
        return F.when(wanted, F.try_variant_get(value, "$", field.dataType.simpleString()))
    return (F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(kind.rlike(_NUMBER), _as_written(value, payload, field.name)))


def _as_written(value: Column, payload: Column, name: str) -> Column:
    """The digits of a number as they stand in the payload, such as ``1.50``; where
    the name occurs more than once, those that give the number."""
    found = F.regexp_extract_all(payload, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    same = F.filter(found, lambda digits: digits.try_cast("double") == number)
    return F.coalesce(F.get(same, F.lit(0)), F.try_variant_get(value, "$", "string"))


def decode_transactions(messages: DataFrame, value_col: str = "value",
                        keep: list[str] | None = None) -> DataFrame:
    """Decode the transaction payload into the five transaction columns.

    ``keep`` lists message columns carried through in front (default: every
    column except the payload). Works on tables and streams alike.
    """
    keep = [c for c in messages.columns if c != value_col] if keep is None else keep
    parsed = _decoded(F.col(value_col), TRANSACTION_SCHEMA).alias("_tx")
    return messages.select(*keep, parsed).select(
        *keep, *[F.col(f"_tx.{f}").alias(f) for f in TRANSACTION_FIELDS])


def decode_alerts(messages: DataFrame, value_col: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Decode the seven-field alert payload. The literal text ``None`` that some
    scorers write for missing text is kept as text."""
    keep = [c for c in messages.columns if c != value_col] if keep is None else keep
    parsed = _decoded(F.col(value_col), ALERT_SCHEMA).alias("_al")
    return messages.select(*keep, parsed).select(
        *keep, *[F.col(f"_al.{f}").alias(f) for f in ALERT_FIELDS])


def decode_identified_transactions(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decode transactions whose producer gives each payment a ``message_id``."""
    schema = T.StructType([T.StructField("message_id", T.LongType()), *TRANSACTION_SCHEMA.fields])
    return messages.select(*keep, _decoded(F.col("value"), schema).alias("_tx")).select(
        *keep, *[F.col(f"_tx.{f}").alias(f) for f in schema.names])


def encode_transactions(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Encode each row's five transaction fields as one unkeyed UTF-8 JSON message.

    Every key is always present: missing text and missing, NaN or infinite
    amounts are written as JSON ``null``, so the payload is strict JSON and
    decodes back to the same five fields.
    """
    key_cols = key_cols or []
    payload = F.struct(
        F.col("timestamp"), F.col("user_id"), finite_amount("amount").alias("amount"),
        F.col("merchant"), F.col("location"))
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    return df.select(*key_cols, F.encode(text, "UTF-8").alias("value"))


def encode_alerts(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Encode alert rows as the seven-field JSON alert payload (NULL as JSON null)."""
    payload = F.struct(
        F.col("timestamp"), F.col("user_id"), finite_amount("amount").alias("amount"),
        F.col("merchant"), F.col("location"),
        F.col("fraud_probability").cast("double").alias("fraud_probability"),
        F.col("is_fraud").cast("int").alias("is_fraud"))
    return df.select(*(key_cols or []), F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))
