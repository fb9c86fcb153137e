"""SQL expressions for BSON-encoded sizes, on which MongoDB's document size limit is based.

Sizes follow the specification at bsonspec.org. Values are assumed to be non-null.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

_FIXED_BYTES = {IntegerType: 4, LongType: 8, DecimalType: 16}

# Strings, documents and arrays have a four-byte length prefix and a null terminator.
_FRAME_OVERHEAD_BYTES = 5

# Each field has a type byte and a null terminator after its name.
_FIELD_OVERHEAD_BYTES = 2


def value_bytes(value: str, data_type: DataType) -> str:
    """Return the size in bytes of a number, a string, or a struct of such values."""
    if isinstance(data_type, StringType):
        return f"({_FRAME_OVERHEAD_BYTES}L + octet_length({value}))"
    if isinstance(data_type, StructType):
        field_sizes = (
            field_bytes(f.name, value_bytes(f"{value}.{f.name}", f.dataType))
            for f in data_type
        )
        return f"({' + '.join([f'{_FRAME_OVERHEAD_BYTES}L', *field_sizes])})"
    return f"{_FIXED_BYTES[type(data_type)]}L"


def field_bytes(name: str, value_size: str) -> str:
    """Return the size in bytes of a document field, given the size of its value."""
    return f"{_FIELD_OVERHEAD_BYTES + len(name.encode())} + {value_size}"


def array_bytes(count: str, payload_size: str) -> str:
    """Return the size in bytes of an array of `count` elements totalling `payload_size` bytes.

    Elements are keyed by their index, which needs an extra digit at each power of ten.
    """
    extra_digits = (f"greatest({count} - {10**power}L, 0)" for power in range(1, 19))
    return f"({_FRAME_OVERHEAD_BYTES} + {count} * {_FIELD_OVERHEAD_BYTES + 1} + {' + '.join(extra_digits)} + {payload_size})"
