"""Strict casts for JSON values stored as variants.

Spark's built-in casts coerce ``"8"`` and ``8.0`` to the integer 8, and any value to a string.
These casts return null on a type mismatch instead.

A ``Shape`` describes the target schema: a scalar type name (``int``, ``bigint``, ``string`` or
``variant``), a list containing an array's element shape, or a dict of a struct's field shapes.
"""

Shape = str | list["Shape"] | dict[str, "Shape"]

# Maps each scalar type to the schema_of_variant result that it accepts.
_ACCEPTED_VARIANT_TYPES = {"int": "BIGINT", "bigint": "BIGINT", "string": "STRING"}


def to_spark_type(shape: Shape) -> str:
    """Convert ``shape`` to a Spark DDL type string."""
    if isinstance(shape, list):
        return f"array<{to_spark_type(shape[0])}>"
    if isinstance(shape, dict):
        fields = ", ".join(
            f"{key}: {to_spark_type(field_shape)}" for key, field_shape in shape.items()
        )
        return f"struct<{fields}>"
    return shape


def cast_strict(value: str, shape: Shape) -> str:
    """Cast the variant ``value`` to ``shape``. Only the parts with a type mismatch become null."""
    if shape == "variant":
        return value
    if isinstance(shape, list):
        items = f"try_cast({value} AS array<variant>)"
        return f"transform({items}, item -> {cast_strict('item', shape[0])})"
    if isinstance(shape, dict):
        fields = ", ".join(
            f"'{key}', " + cast_strict(f"variant_get({value}, '$.{key}')", field_shape)
            for key, field_shape in shape.items()
        )
        is_object = f"try_cast({value} AS map<string, variant>) IS NOT NULL"
        return f"if({is_object}, named_struct({fields}), NULL)"
    type_matches = f"schema_of_variant({value}) = '{_ACCEPTED_VARIANT_TYPES[shape]}'"
    return f"if({type_matches}, try_cast({value} AS {shape}), NULL)"
