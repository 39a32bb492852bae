"""Schema evolution for nested schemas inferred from the data."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    exists,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from forgepulse.functions.columns import top_level

ConflictResolver = Callable[[DataType, DataType], DataType]

# Path to a nested field: its index in each struct, and 0 for each array level.
_FieldPath = tuple[int, ...]


def merge_types(
    first: DataType, second: DataType, on_conflict: ConflictResolver
) -> DataType:
    """Merge ``second`` into ``first``, appending new fields; ``on_conflict`` resolves mismatches."""
    if isinstance(first, StructType) and isinstance(second, StructType):
        types = {field.name: field.dataType for field in first}
        for field in second:
            existing_type = types.get(field.name, field.dataType)
            types[field.name] = merge_types(existing_type, field.dataType, on_conflict)
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(
            merge_types(first.elementType, second.elementType, on_conflict)
        )
    return first if first == second else on_conflict(first, second)


def keep_first(first: DataType, _second: DataType) -> DataType:
    """Resolve a type conflict by keeping the first type."""
    return first


def widest(first: DataType, second: DataType) -> DataType:
    """Resolve a type conflict by widening to a common numeric type, falling back to string."""
    if {type(first), type(second)} <= {LongType, DecimalType}:
        return DecimalType(
            38, max(getattr(first, "scale", 0), getattr(second, "scale", 0))
        )
    if isinstance(first, NumericType) and isinstance(second, NumericType):
        return DoubleType()
    return StringType()


def retype_null_string_fields(
    schema: StructType, other_schema: StructType, load_df: Callable[[], DataFrame]
) -> StructType:
    """Return ``schema`` with each all-null string field given its type from ``other_schema``.

    A field containing only nulls or empty arrays is inferred as string by default, which must not
    coerce its first non-null values to strings. ``load_df`` must return data in the field order of
    ``schema``. It is called only if a string field has a type conflict, and scanning stops once a
    non-null value has been found for every such field.
    """
    candidates = dict(_find_string_conflicts(schema, other_schema))
    df = load_df() if candidates else None
    while candidates:
        flags = array(*[_has_value(top_level, df.schema, path) for path in candidates])
        row = (
            df.select(flags.alias("flags")).where(array_contains("flags", True)).first()
        )
        if row is None:
            break
        candidates = {
            path: candidates[path]
            for path, has_value in zip(candidates, row["flags"])
            if not has_value
        }
    for path, data_type in candidates.items():
        schema = _replace_type_at_path(schema, path, data_type)
    return schema


def is_additive_change(old: StructType, new: StructType) -> bool:
    """Return whether every field shared by the two schemas has the same type in both."""
    return merge_types(old, new, keep_first) == merge_types(
        old, new, lambda _, new_type: new_type
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a schema at least as wide as its own, filling missing fields with null."""
    source = df.schema.toNullable()
    target = schema.toNullable()
    return df.select(_cast_fields(top_level, source, target))


def union_with_merged_schema(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by name, merging their schemas and widening conflicting types."""
    schema = merge_types(first.schema, second.schema, widest)
    return conform_to_schema(first, schema).union(conform_to_schema(second, schema))


def resolve_case_collisions(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Append underscores to names that match an earlier sibling or reserved name, ignoring case.

    JSON keys are case-sensitive, but Spark cannot store both ``type`` and ``Type`` in one struct.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved}
    renamed = StructType()
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renamed.add(name, resolve_case_collisions(field.dataType))
    return renamed


def leaves(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every leaf field. Arrays get a ``[]`` suffix."""
    for field in schema:
        path = prefix + field.name
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            path = path + "[]"
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            yield from leaves(data_type, path + ".")
        else:
            yield path, data_type


def _find_string_conflicts(
    current: DataType, other: DataType, path: _FieldPath = ()
) -> Iterator[tuple[_FieldPath, DataType]]:
    if isinstance(current, StructType) and isinstance(other, StructType):
        for index, field in enumerate(current):
            if field.name in other.names:
                other_field_type = other[field.name].dataType
                yield from _find_string_conflicts(
                    field.dataType, other_field_type, (*path, index)
                )
    elif isinstance(current, ArrayType) and isinstance(other, ArrayType):
        yield from _find_string_conflicts(
            current.elementType, other.elementType, (*path, 0)
        )
    elif current == StringType() != other:
        yield path, other


def _has_value(
    get_field: Callable[[str], Column], schema: StructType, path: _FieldPath
) -> Column:
    def has_value_at(value: Column, data_type: DataType, subpath: _FieldPath) -> Column:
        if not subpath:
            return value.isNotNull()
        if isinstance(data_type, ArrayType):
            return exists(
                value,
                lambda item: has_value_at(item, data_type.elementType, subpath[1:]),
            )
        return _has_value(value.getField, data_type, subpath)

    field = schema[path[0]]
    return has_value_at(get_field(field.name), field.dataType, path[1:])


def _replace_type_at_path(
    parent: DataType, path: _FieldPath, new_type: DataType
) -> DataType:
    if not path:
        return new_type
    if isinstance(parent, ArrayType):
        return ArrayType(_replace_type_at_path(parent.elementType, path[1:], new_type))
    fields, field = list(parent), parent[path[0]]
    fields[path[0]] = StructField(
        field.name, _replace_type_at_path(field.dataType, path[1:], new_type)
    )
    return StructType(fields)


def _cast_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    def cast_field(name: str, data_type: DataType) -> Column:
        if name not in source.names:
            return lit(None).cast(data_type)
        return _cast_value(get_field(name), source[name].dataType, data_type)

    return [
        cast_field(field.name, field.dataType).alias(field.name) for field in target
    ]


def _cast_value(value: Column, source: DataType, target: DataType) -> Column:
    """Cast recursively. New fields are null, and structs or arrays cast to string become JSON."""
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = _cast_fields(value.getField, source, target)
        return when(value.isNotNull(), struct(fields))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        element_types = source.elementType, target.elementType
        return transform(value, lambda item: _cast_value(item, *element_types))
    if isinstance(source, (StructType, ArrayType)):
        return to_json(value)
    # A string field is only retyped when all of its values are null.
    return (lit(None) if source == StringType() else value).cast(target)
