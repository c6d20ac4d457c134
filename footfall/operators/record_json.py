"""The exchange format: one JSON object per record, with ``"Not available"`` for every unknown value.

That text also stands in for numbers and booleans, so members have mixed types. Inside the library unknown
values are null; variants bridge the two forms.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.labels import NOT_AVAILABLE, or_not_available

NESTED_FIELD_TYPES = {
    "location": {
        "latitude": "double",
        "longitude": "double",
        "city": "string",
        "country": "string",
    },
    "user_agent": {
        "mobile": "boolean",
        "string": "string",
        "os_family": "string",
        "browser_family": "string",
    },
}
ALL_NESTED_FIELDS = tuple(
    f"{parent}.{field}"
    for parent, fields in NESTED_FIELD_TYPES.items()
    for field in fields
)
AGENT_STRING_FIELD = "user_agent.string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Matches the text of any JSON value other than a string or null.
NON_STRING_JSON_PATTERN = (
    r"^(?:[\[{]|(?:true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)\z)"
)
# A random JSON key that will not collide with any key in the input.
SENTINEL = f"seal_{uuid.uuid4().hex}"


def encode_record(epoch: Column) -> Column:
    """Encode a row with ``url``, ``user_id``, ``location`` and ``user_agent`` as a JSON line.

    Variants are slow to serialize, so they are only used for rows with a missing number or boolean.
    """

    def fill_missing(value: Column, dtype: str, use_variant: bool) -> Column:
        if dtype == "string":
            return or_not_available(value)
        return (
            F.coalesce(value.cast("variant"), F.lit(NOT_AVAILABLE).cast("variant"))
            if use_variant
            else value
        )

    def serialize(use_variant: bool) -> Column:
        nested = [
            F.struct(
                *[
                    fill_missing(F.col(parent)[name], dtypes[name], use_variant).alias(
                        name
                    )
                    for name in dtypes
                ]
            ).alias(parent)
            for parent, dtypes in NESTED_FIELD_TYPES.items()
        ]
        return F.to_json(
            F.struct(
                "url",
                "user_id",
                epoch.cast("decimal(18, 1)").alias("timestamp"),
                *nested,
            )
        )

    needs_variant = (
        F.isnull("location.latitude")
        | F.isnull("location.longitude")
        | F.isnull("user_agent.mobile")
    )
    return F.when(needs_variant, serialize(use_variant=True)).otherwise(
        serialize(use_variant=False)
    )


def json_number(variant: Column) -> Column:
    """Convert a variant to a double, or null if it is not a JSON number."""
    return F.nullif(F.to_json(variant), F.lit(f'"{NOT_AVAILABLE}"')).try_cast("double")


def json_boolean(variant: Column) -> Column:
    """Convert a variant to a boolean, or null if it is not JSON ``true`` or ``false``."""
    return F.try_element_at(
        F.expr("map('true', true, 'false', false)"), F.to_json(variant)
    )


def decode_lines(
    lines: DataFrame,
    nested: Sequence[str] = ALL_NESTED_FIELDS,
    keep_apostrophes: bool = False,
) -> DataFrame:
    """Add ``is_record``, ``user_id``, ``url``, ``event_epoch`` and structs of the requested ``nested`` fields.

    ``line`` is a valid record if it is exactly one JSON object with a numeric ``timestamp`` and string ``url``
    and ``user_id``; other lines decode to nulls. Some collectors wrap their lines in apostrophes, so all
    apostrophes are removed first unless ``keep_apostrophes`` is set.
    """
    fields_by_parent: dict[str, list[str]] = {}
    for parent, field in (path.split(".") for path in nested):
        fields_by_parent.setdefault(parent, []).append(field)
    text = F.col("line") if keep_apostrophes else _strip_apostrophes(F.col("line"))
    record = F.when(_is_record(F.col("_parsed"), text), F.col("_parsed.found"))
    return (
        lines.withColumn("_parsed", _parse_with_sentinel(text, fields_by_parent))
        .select(*lines.columns, F.inline_outer(record))
        .select(
            *lines.columns,
            F.col("timestamp").isNotNull().alias("is_record"),
            "user_id",
            "url",
            F.col("timestamp").alias("event_epoch"),
            *[
                _build_typed_struct(parent, fields, text)
                for parent, fields in fields_by_parent.items()
            ],
        )
    )


def decode_records(
    lines: DataFrame,
    nested: Sequence[str] = ALL_NESTED_FIELDS,
    keep_apostrophes: bool = False,
) -> DataFrame:
    """Decode lines with :func:`decode_lines` and keep only the valid records."""
    return (
        decode_lines(lines, nested, keep_apostrophes)
        .where("is_record")
        .drop("is_record")
    )


def flatten_nested_fields() -> list[Column]:
    """Flatten ``location`` and ``user_agent`` into top-level columns, aliasing the user agent string as ``agent``."""
    return [
        F.col(path).alias("agent") if path == AGENT_STRING_FIELD else F.col(path)
        for path in ALL_NESTED_FIELDS
    ]


def _strip_apostrophes(text: Column) -> Column:
    return F.when(text.contains("'"), F.replace(text, F.lit("'"), F.lit(""))).otherwise(
        text
    )


def _parse_with_sentinel(text: Column, nested: Mapping[str, Sequence[str]]) -> Column:
    """Parse the text wrapped in a JSON array that is followed by the sentinel key.

    ``from_json`` ignores anything after the first value, so on its own it would accept two concatenated lines.
    """
    schema_fields = ["timestamp: double", "user_id: string", "url: string"]
    for parent, fields in nested.items():
        struct_fields = [
            f"{name}: {'string' if NESTED_FIELD_TYPES[parent][name] == 'string' else 'variant'}"
            for name in fields
        ]
        schema_fields.append(f"{parent}: struct<{', '.join(struct_fields)}>")
    wrapped = F.concat(F.lit('{"found":['), text, F.lit(f'],"{SENTINEL}":true}}'))
    return F.from_json(
        wrapped,
        f"found array<struct<{', '.join(schema_fields)}>>, {SENTINEL} boolean, fault string",
        STRICT_JSON_OPTIONS,
    )


def _is_record(parsed: Column, text: Column) -> Column:
    # The corrupt record column is set for both malformed JSON and type mismatches; a second parse distinguishes them.
    is_json = parsed["fault"].isNull() | F.try_parse_json(parsed["fault"]).isNotNull()
    record = F.get(parsed["found"], 0)
    has_strings = _is_json_string(record["user_id"], text, "user_id") & _is_json_string(
        record["url"], text, "url"
    )
    is_single_value = parsed[SENTINEL].isNotNull() & (F.size(parsed["found"]) == 1)
    return is_single_value & record["timestamp"].isNotNull() & is_json & has_strings


def _is_json_string(value: Column, text: Column, path: str) -> Column:
    """Check for a JSON string. ``from_json`` reads ``42`` and ``"42"`` alike; only such ambiguous values are reparsed."""
    variant = F.try_variant_get(F.try_parse_json(text), f"$.{path}", "variant")
    return F.when(
        value.rlike(NON_STRING_JSON_PATTERN), F.schema_of_variant(variant) == "STRING"
    ).otherwise(value.isNotNull())


def _build_typed_struct(parent: str, fields: Sequence[str], text: Column) -> Column:
    def decode_field(field: str) -> Column:
        path = f"{parent}.{field}"
        dtype = NESTED_FIELD_TYPES[parent][field]
        value = F.col(path)
        if dtype != "string":
            return json_number(value) if dtype == "double" else json_boolean(value)
        is_available = F.lit(path == AGENT_STRING_FIELD) | (value != NOT_AVAILABLE)
        return F.when(is_available & _is_json_string(value, text, path), value)

    return F.struct(*[decode_field(field).alias(field) for field in fields]).alias(
        parent
    )
