"""Strict, type-checked access to JSON text, built on Spark's VARIANT type.

Spark's built-in parsers are too lenient for change messages: they ignore trailing content and
coerce `"7"` or `true` to a number. This module requires a document to be exactly one JSON value,
and reads a field only if it has the requested JSON type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import configure

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# In Spark's JSON output, only numbers parsed as floating point use this notation.
_FLOAT_NOTATION_PATTERN = r"\dE|\.0(?!\d)"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[-\d.E]*+|[^-"\d]++'


@dataclass(frozen=True, eq=False)
class Json:
    """Accessor for a path in a parsed document; `doc["source"]["db"].string()` returns a Column."""

    document: Column
    path: str = "$"

    def __getitem__(self, name: str) -> Json:
        if '"' in name:
            raise ValueError(
                f"use fields() for a name that holds a double quote: {name}"
            )
        return Json(self.document, f'{self.path}["{name}"]')

    def exists(self) -> Column:
        """Return true if the path exists, even if its value is JSON null."""
        return self.value().isNotNull()

    def is_set(self) -> Column:
        """Return true if the path exists and its value is not JSON null."""
        return self._get("string").isNotNull()

    def is_object(self) -> Column:
        """Return true for a JSON object, even an empty one."""
        return self._get("struct<>").isNotNull()

    def is_string(self) -> Column:
        """Return true for a JSON string."""
        return self._type().eqNullSafe("STRING")

    def is_number(self) -> Column:
        """Return true for a JSON number of any size; quoted numbers count as strings."""
        return (
            F.substring(self._type(), 1, 3).isin("BIG", "DEC", "DOU").eqNullSafe(True)
        )

    def string(self) -> Column:
        """Return the unescaped string, or null if the value is not a string."""
        return F.when(self.is_string(), self._get("string"))

    def string_or_empty(self) -> Column:
        """Return the unescaped string, or '' if the value is not a string."""
        return F.when(self.is_string(), self._get("string")).otherwise("")

    def integer(self) -> Column:
        """Return the value if it is a 64-bit integer literal (not `1.0` or `1e3`), else null."""
        return F.when(self._type() == "BIGINT", self._get("bigint"))

    def positive_integer(self) -> Column:
        """Return the value if it is a positive 64-bit integer literal, else 0."""
        return F.greatest(self.integer(), F.lit(0).cast("bigint"))

    def number(self, data_type: str) -> Column:
        """Cast a number to `data_type`, returning null for non-numeric values or on overflow.

        Integer types truncate the fractional part; decimal types round half away from zero.
        """
        return F.when(self.is_number(), self._get(data_type))

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, else null."""
        return F.when(self._type() == "BOOLEAN", self._get("boolean"))

    def time(self, data_type: str = "timestamp") -> Column:
        """A valid time of exactly the form 2024-01-02T03:04:05Z, or null."""
        return F.regexp_extract(
            self._get("string"), _UTC_TIMESTAMP_PATTERN, 0
        ).try_cast(data_type)

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient rules, for types with no JSON equivalent."""
        return self._get(data_type)

    def fields(self) -> Column:
        """Return an object's fields as a map from name to VARIANT, or null for non-objects."""
        return self._get("map<string,variant>")

    def elements(self) -> Column:
        """Return an array's elements as VARIANTs, or null for non-arrays."""
        return self._get("array<variant>")

    def value(self) -> Column:
        """Return the value as a VARIANT, or null if it is missing."""
        return self._get("variant")

    def text(self) -> Column:
        """Return the value as compact JSON with sorted keys, or null if it is missing."""
        return F.to_json(self.value())

    def object_text(self) -> Column:
        """Like `text`, but returns null for non-objects and is about twice as fast."""
        return F.to_json(self.fields())

    def _get(self, data_type: str) -> Column:
        return F.try_variant_get(self.document, self.path, data_type)

    def _type(self) -> Column:
        return F.schema_of_variant(self.value())


def parse_json(df: DataFrame, column: str) -> tuple[DataFrame, Json]:
    """Parse a JSON string column once per row and return the DataFrame and a `Json` accessor.

    Spark's parser stops after the first value. To detect trailing content, the input is wrapped
    in an array with its own checksum as the second element. Trailing content either makes the
    array invalid or displaces the checksum.
    """
    configure(df.sparkSession)
    name = f"_parsed_{column}"
    checksum = F.xxhash64(column)
    wrapped = F.concat(
        F.lit("["), F.col(column), F.lit(","), checksum.cast("string"), F.lit("]")
    )
    validated = F.when(
        F.try_variant_get(name, "$[1]", "bigint") == checksum, F.col(name)
    )
    parsed_df = df.withColumn(name, F.try_parse_json(wrapped))
    return parsed_df.withColumn(name, optimizer_barrier(validated)), Json(
        F.col(name), "$[0]"
    )


def optimizer_barrier(value: Column) -> Column:
    """Return the same value, but prevent the optimizer from inlining it into downstream filters."""
    return F.explode(F.array(value))


def register_json_functions(spark: SparkSession) -> None:
    """Register the SQL UDF `json_string(data, name)`, which returns a top-level string or ''."""
    parsed = "try_parse_json(concat('[', data, ',', xxhash64(data), ']'))"
    is_valid = f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64(data)"
    field = f"try_element_at(try_variant_get({parsed}, '$[0]', 'map<string,variant>'), name)"
    configure(spark).sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION json_string(data STRING, name STRING)
        RETURNS STRING
        RETURN if({is_valid} AND schema_of_variant({field}) = 'STRING', string({field}), '')"""
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, null, object or array."""
    names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    lookup = F.create_map(*(F.lit(text) for pair in names.items() for text in pair))
    return F.coalesce(
        lookup[F.substring(F.schema_of_variant(value), 1, 3)], F.lit("number")
    )


def json_differs(left: Column, right: Column) -> Column:
    """Return true if two `Json.text` outputs represent different JSON values (null-safe)."""
    return ~left.eqNullSafe(right) & ~_canonicalize_json(left).eqNullSafe(
        _canonicalize_json(right)
    )


def _canonicalize_json(text: Column) -> Column:
    """Normalize `Json.text` output so that equal JSON values produce identical strings.

    Key order, escapes and trailing zeros are already normalized. That leaves numbers in
    scientific notation, at any depth, so only values that contain one are tokenized.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    normalized = F.array_join(F.transform(tokens, _expand_scientific_notation), "")
    return F.when(
        ~text.startswith('"') & text.rlike(_FLOAT_NOTATION_PATTERN), normalized
    ).otherwise(text)


def _expand_scientific_notation(token: Column) -> Column:
    value = F.when(token.rlike(_FLOAT_NOTATION_PATTERN), token.try_cast("double"))
    decimals = (value.try_cast(f"decimal(38,{scale})") for scale in (38, 18, 0))
    candidates = (
        F.when(decimal.cast("double") == value, F.to_json(decimal.cast("variant")))
        for decimal in decimals
    )
    return F.coalesce(*candidates, token)
