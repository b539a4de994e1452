"""The message payload: one JSON object with the five application fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

APPLICATION_FIELDS = ("ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card", "Interest_Rate")

APPLICATION_SCHEMA = StructType([
    StructField("ID", StringType()),
    StructField("Outstanding_Debt", FloatType()),
    StructField("Credit_Mix", StringType()),
    StructField("Num_Credit_Card", IntegerType()),
    StructField("Interest_Rate", IntegerType()),
])

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(APPLICATION_SCHEMA.fields + [StructField(_CORRUPT, StringType())])
_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
# An object may end only where the text does; few payloads hold such a brace earlier.
_TEXT_AFTER_BRACE = r"\}\s*\S"
# A debt given as a JSON string: Spark would read "NaN" or "Infinity" there.
_QUOTED_DEBT = r'"Outstanding_Debt"\s*:\s*"'


def with_decoded_application(df: DataFrame, value: str = "value", into: str = "app") -> DataFrame:
    """Add a struct column ``into`` decoding the UTF-8 JSON payload in
    ``value``: ``ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card,
    Interest_Rate, corrupt, malformed``.

    Keys match exactly, extra keys are ignored, a missing key or JSON null is
    NULL. Integer fields take only integral JSON numbers that fit 32 bits; a
    quoted number is NULL in any numeric field. ``corrupt`` flags a non-empty
    payload that is not a JSON object (``malformed``) or has a field of the
    wrong type; NULL and empty payloads are neither, while one of blanks is both.
    The struct leaves through a generator, which the optimizer does not look
    through: filters and joins on the fields never repeat the parse.
    """
    raw = F.col(value)
    parsed = df.withColumn("_json", F.from_json(raw.cast("string"), _PARSE_SCHEMA, _OPTIONS))
    j = F.col("_json")
    text = raw.cast("string")
    raw_debt = j["Outstanding_Debt"]
    special_debt = F.isnan(raw_debt) | (F.abs(raw_debt) == F.lit(float("inf")))
    quoted_special = F.coalesce(special_debt & text.rlike(_QUOTED_DEBT), F.lit(False))
    empty = raw.isNull() | (F.length(raw) == 0)
    # The parser stops at the end of the first object, so the text is also read inside
    # brackets and inside an object: no tail closes both.
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<ID:string>>")
    in_object = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x struct<ID:string>")
    alone = F.coalesce((F.size(in_list) == 1) & in_object["x"].isNotNull(), F.lit(False))
    trailing = F.when(text.rlike(_TEXT_AFTER_BRACE), ~alone).otherwise(F.lit(False))
    # Blanks alone give no struct at all.
    bad_field = j.isNull() | j[_CORRUPT].isNotNull() | quoted_special
    all_null = (j["ID"].isNull() & raw_debt.isNull() & j["Credit_Mix"].isNull()
                & j["Num_Credit_Card"].isNull() & j["Interest_Rate"].isNull())
    # Only payloads whose parse failed outright are re-checked for being an object.
    malformed = F.when(empty, F.lit(False)).when(F.col("_trailing"), F.lit(True)).when(
        bad_field & all_null, j.isNull() | F.from_json(text, f"{_CORRUPT} string", _OPTIONS)[_CORRUPT].isNotNull()).otherwise(F.lit(False))
    whole = ~F.col("_trailing")
    decoded = F.struct(
        F.when(whole, j["ID"]).alias("ID"),
        F.when(whole & ~quoted_special, raw_debt).alias("Outstanding_Debt"),
        F.when(whole, j["Credit_Mix"]).alias("Credit_Mix"),
        F.when(whole, j["Num_Credit_Card"]).alias("Num_Credit_Card"),
        F.when(whole, j["Interest_Rate"]).alias("Interest_Rate"),
        F.when(empty, F.lit(False)).otherwise(bad_field | F.col("_trailing")).alias("corrupt"),
        malformed.alias("malformed"),
    )
    return parsed.withColumn("_trailing", F.coalesce(trailing, F.lit(False))).withColumn(
        into, F.explode(F.array(decoded))).drop("_json", "_trailing")


def encode_application(id_: Column, debt: Column, mix: Column, cards: Column,
                       interest: Column) -> Column:
    """The payload of one application: a compact JSON object with the five
    keys in schema order. NULL strings are omitted keys."""
    return F.to_json(F.struct(id_.alias("ID"), debt.alias("Outstanding_Debt"),
                              mix.alias("Credit_Mix"), cards.alias("Num_Credit_Card"),
                              interest.alias("Interest_Rate")))
