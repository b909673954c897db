"""Strict parsing of JSON payloads against an explicit record schema.

``from_json`` is too permissive for ingestion: it ignores text after the first value, coerces
numbers to strings and does not report why a record failed. Payloads are therefore validated with
Python's JSON decoder, one Arrow batch at a time.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from panewise.functions.columns import ColumnOrName
from panewise.sources.json_text import (
    JsonObjectParser,
    field_types,
    replace_lone_surrogates,
)

OK = "ok"

# Takes a JSON value, its path and a dict of the first failing path for each error type.
# Returns the value to store.
_Validator = Callable[[Any, str, dict[str, str]], Any]


def _make_integer_converter(bits: int) -> Callable[..., int | None]:
    limit = 2 ** (bits - 1)
    return lambda value, *_: (
        value if type(value) is int and -limit <= value < limit else None
    )


# Each converter returns the value to store, or None if the JSON value is invalid for the type.
_PRIMITIVE_CONVERTERS: dict[DataType, _Validator] = {
    LongType(): _make_integer_converter(64),
    IntegerType(): _make_integer_converter(32),
    DoubleType(): lambda value, *_: (
        float(value) if type(value) in (int, float) else None
    ),
    BooleanType(): lambda value, *_: value if type(value) is bool else None,
    StringType(): lambda value, *_: (
        replace_lone_surrogates(value) if type(value) is str else None
    ),
}


def parse_json_record(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse bytes into a struct of ``status``, ``fault`` and the schema's fields.

    ``status`` is the first match among ``empty``, ``bad_encoding``, ``bad_json`` (not exactly one
    JSON object), ``missing_field`` (a non-nullable field or element is absent or null),
    ``bad_type`` and ``ok``. For ``missing_field`` and ``bad_type``, ``fault`` is the first path
    with that error, such as ``device.tags[2]``. The fields are null unless the status is ``ok``.
    Structs, arrays and maps with string keys are supported. Unknown fields are ignored, and
    duplicate keys take the last value.
    """
    status_schema = StructType().add("status", StringType()).add("fault", StringType())
    if not set(status_schema.names).isdisjoint(schema.names):
        raise ValueError("A record cannot have fields named status or fault")
    result_type = StructType([*status_schema, *schema.toNullable()])
    arrow_type = to_arrow_type(result_type)
    validate = _make_validator(schema, False, "")

    def parse_batch(batch: pa.Array) -> pa.Array:
        parser = JsonObjectParser()
        return pa.array(
            [_parse(data, parser, validate) for data in batch.to_pylist()], arrow_type
        )

    return F.arrow_udf(parse_batch, result_type)(payload)


def json_field_types(payload: ColumnOrName) -> Column:
    """Return a payload's distinct ``field_path`` and ``value_type`` pairs; ``$`` is the root.

    A payload that is not exactly one JSON object gets a single entry of type ``unreadable``.
    """
    result_type = ArrayType(StructType.fromDDL("field_path string, value_type string"))
    arrow_type = to_arrow_type(result_type)

    def infer_types(
        data: bytes | None, parser: JsonObjectParser
    ) -> list[tuple[str, str]]:
        try:
            path_types = field_types(parser.read(data or b""))
        except ValueError:
            return [("$", "unreadable")]
        return list(
            {
                (replace_lone_surrogates(path), type_name)
                for path, type_name in path_types
            }
        )

    def describe_batch(batch: pa.Array) -> pa.Array:
        parser = JsonObjectParser()
        return pa.array(
            [infer_types(data, parser) for data in batch.to_pylist()], arrow_type
        )

    return F.arrow_udf(describe_batch, result_type)(payload)


def _parse(
    data: bytes | None, parser: JsonObjectParser, validate: _Validator
) -> dict[str, Any]:
    if not data:
        return {"status": "empty"}
    try:
        fields = parser.read(data)
    except UnicodeDecodeError:
        return {"status": "bad_encoding"}
    except ValueError:
        return {"status": "bad_json"}
    record = validate(fields, "", errors := {})
    if not errors:
        return record | {"status": OK}
    status = "missing_field" if "missing_field" in errors else "bad_type"
    return {
        "status": status,
        "fault": replace_lone_surrogates(errors[status].removeprefix(".")),
    }


def _make_validator(data_type: DataType, nullable: bool, name: str) -> _Validator:
    convert = _make_converter(data_type, name)

    def validate(value: Any, path: str, errors: dict[str, str]) -> Any:
        if value is None:
            if not nullable:
                errors.setdefault("missing_field", path)
        elif (value := convert(value, path, errors)) is None:
            errors.setdefault("bad_type", path)
        return value

    return validate


def _make_converter(data_type: DataType, name: str) -> _Validator:
    def convert_struct(value: Any, path: str, errors: dict[str, str]) -> dict | None:
        if type(value) is dict:
            return {
                k: validate(value.get(k), f"{path}.{k}", errors)
                for k, validate in fields
            }
        return None

    def convert_array(value: Any, path: str, errors: dict[str, str]) -> list | None:
        if type(value) is list:
            return [
                validate_item(item, f"{path}[{i}]", errors)
                for i, item in enumerate(value)
            ]
        return None

    def convert_map(value: Any, path: str, errors: dict[str, str]) -> dict | None:
        if type(value) is dict:
            return {
                replace_lone_surrogates(k): validate_item(
                    value[k], f"{path}.{k}", errors
                )
                for k in value
            }
        return None

    match data_type:
        case StructType():
            fields = [
                (f.name, _make_validator(f.dataType, f.nullable, f.name))
                for f in data_type
            ]
            return convert_struct
        case ArrayType():
            validate_item = _make_validator(
                data_type.elementType, data_type.containsNull, name
            )
            return convert_array
        case MapType(keyType=StringType()):
            validate_item = _make_validator(
                data_type.valueType, data_type.valueContainsNull, name
            )
            return convert_map
    if data_type not in _PRIMITIVE_CONVERTERS:
        raise ValueError(
            f"Field {name} has the unsupported type {data_type.simpleString()}"
        )
    return _PRIMITIVE_CONVERTERS[data_type]
