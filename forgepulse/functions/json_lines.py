"""Strict JSON Lines parsing: a line is malformed unless it contains exactly one object.

Spark's JSON reader is more lenient. It expands an array into multiple rows and ignores anything
after the first value, so two concatenated events would be read as one. Here each line is wrapped in
an envelope of two nested arrays, which have one element each only if the line is a single value.
This validates and parses nearly every line in one pass.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    ltrim,
    try_parse_json,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from forgepulse.functions.columns import ColumnOrName, as_column

STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return ltrim(line) == ""


def starts_with_json_object(line: ColumnOrName) -> Column:
    """Check whether the line starts with ``{``, ignoring leading whitespace."""
    return as_column(line).startswith("{") | as_column(line).rlike(r"\A\s+\{")


def parse_json_envelope(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a line into an envelope for ``is_json_object`` and ``unwrap_json_envelope``."""
    envelope_schema = (
        StructType()
        .add("values", ArrayType(ArrayType(schema)))
        .add("closed", BooleanType())
        .add("flawed", StringType())
    )
    wrapped = concat(lit('{"values":[['), line, lit(']],"closed":true}'))
    return from_json(
        wrapped,
        envelope_schema,
        {**STRICT_SYNTAX, "columnNameOfCorruptRecord": "flawed"},
    )


def is_json_object(line: ColumnOrName, envelope: Column) -> Column:
    """Check whether the line is exactly one JSON object; never null.

    Spark marks both type mismatches and syntax errors as corrupt records, so those few lines are
    reparsed without a schema to distinguish them. The few lines that could have closed both
    envelope arrays are reparsed inside an object, where an unmatched bracket is an error.
    """
    line, arrays = as_column(line), envelope["values"]
    is_valid_json = (
        envelope["flawed"].isNull() | try_parse_json(envelope["flawed"]).isNotNull()
    )
    is_single_value = (
        envelope["closed"]
        & (array_size(arrays) == 1)
        & (array_size(get(arrays, 0)) == 1)
    )
    may_close_envelope = reduce(
        or_, [line.contains("]" + next_char) for next_char in "] \t\r\n"]
    )
    wrapped = concat(lit('{"value":'), line, lit(',"closed":true}'))
    is_balanced = ~may_close_envelope | get_json_object(wrapped, "$.closed").isNotNull()
    return coalesce(
        starts_with_json_object(line) & is_single_value & is_valid_json & is_balanced,
        lit(False),
    )


def unwrap_json_envelope(envelope: Column) -> Column:
    """Extract the parsed object from its envelope. Fields with a type mismatch are null."""
    return get(get(envelope["values"], 0), 0)
