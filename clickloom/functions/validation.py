"""Validation of parsed JSON against the event schema.

Values are stored as VARIANT because ``from_json`` would silently coerce the number 7 to the string ``"7"``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    expr,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    when,
)

from clickloom.functions import ColumnOrName
from clickloom.schemas import EVENT_FIELDS, REQUIRED_FIELDS

# Parses a JSON object into the eight event fields, with null for missing fields. Non-objects parse to null.
EVENT_VARIANT_SCHEMA = "struct<{}>".format(
    ", ".join(f"`{name}`: variant" for name in EVENT_FIELDS)
)

ROOT_PATH = "$"

# Maps Spark type names to JSON type names. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a VARIANT that is not SQL NULL.

    The result is ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``.
    """
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def json_string(value: Column) -> Column:
    """Extract a string from a VARIANT, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def is_valid_event(event_col: str) -> Column:
    """Check whether a column parsed with ``EVENT_VARIANT_SCHEMA`` is a valid event. Never returns null."""
    return expr(
        " AND ".join(
            f"{_field_error_sql(event_col, name)} IS NULL" for name in EVENT_FIELDS
        )
    )


def event_validation_errors(event_col: str) -> Column:
    """Return all validation errors for an ``EVENT_VARIANT_SCHEMA`` column as ``(member, problem)`` structs."""
    return expr(_validation_errors_sql(event_col))


def array_validation_errors(events_col: str) -> Column:
    """Return the flattened :func:`event_validation_errors` for all elements of an array column."""
    return expr(
        f"flatten(transform({events_col}, element -> {_validation_errors_sql('element')}))"
    )


def root_validation_error(error_code: str) -> Column:
    """Return an array with a single root-level error that is not tied to any field."""
    return array(
        struct(lit(ROOT_PATH).alias("member"), lit(error_code).alias("problem"))
    )


def _validation_errors_sql(event_col: str) -> str:
    checks = ", ".join(
        f"struct('{name}' AS member, {_field_error_sql(event_col, name)} AS problem)"
        for name in EVENT_FIELDS
    )
    return f"""
        CASE WHEN {event_col} IS NULL THEN array(struct('{ROOT_PATH}' AS member, 'not_object' AS problem))
        ELSE filter(array({checks}), fault -> fault.problem IS NOT NULL) END
    """


def _field_error_sql(event_col: str, field_name: str) -> str:
    value = f"{event_col}.`{field_name}`"
    expected_type = "OBJECT" if field_name == "metadata" else "STRING"
    type_mismatch = f"NOT startswith(schema_of_variant({value}), '{expected_type}')"
    if field_name in REQUIRED_FIELDS:
        return f"CASE WHEN {value} IS NULL THEN 'missing' WHEN {type_mismatch} THEN 'wrong_type' END"
    return f"CASE WHEN NOT is_variant_null({value}) AND {type_mismatch} THEN 'wrong_type' END"
