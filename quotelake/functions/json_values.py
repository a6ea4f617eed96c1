"""Type checks and casts for JSON values stored as VARIANT.

The helpers take and return SQL expression strings, so they also work inside SQL lambda expressions.
A missing field is SQL null, whereas a JSON null is a variant null.
"""

from quotelake.functions.instants import parse_timestamp

# Decimal string with optional surrounding whitespace. Spark's own cast would also accept "1d" and "0x1p3".
NUMERIC_STRING_PATTERN = r"(?i)^\s*[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?|inf|infinity|nan)\s*\z"


def type_tag(value: str) -> str:
    """Return the first three letters of the value's Spark type, or null if the value is missing."""
    return f"left(schema_of_variant({value}), 3)"


def type_name(value: str) -> str:
    """Return the JSON type of a non-missing value: 'null', 'boolean', 'string', 'array', 'object' or 'number'."""
    type_map = "map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({type_map}[{type_tag(value)}], 'number')"


def is_number(value: str) -> str:
    """Check whether the value is a JSON number, which Spark stores as a bigint, decimal or double."""
    return f"{type_tag(value)} IN ('BIG', 'DEC', 'DOU')"


def is_string(value: str) -> str:
    """Check whether the value is a JSON string."""
    return f"schema_of_variant({value}) <=> 'STRING'"


def as_text(value: str) -> str:
    """Cast the value to a string. Strings are unquoted, nulls stay null and other values are serialized as JSON."""
    return f"cast({value} AS string)"


def as_label(value: str) -> str:
    """Format the value as an id or name. Spark casts 17.0 to "17", so restore the ".0" to avoid coin id collisions."""
    text = as_text(value)
    return f"IF({type_tag(value)} = 'DEC' AND try_cast({text} AS bigint) IS NOT NULL, {text} || '.0', {text})"


def is_empty(value: str) -> str:
    """Check whether the value is false, "", [] or {}."""
    text = as_text(value)
    return f"nvl(IF({is_string(value)}, {text} = '', {text} IN ('false', '[]', '{{}}')), false)"


def is_usable_id(value: str) -> str:
    """Check whether the value is a valid coin id: any scalar except null, false, 0 and ""."""
    return f"nvl(IF({is_string(value)}, {as_text(value)} <> '', try_cast({value} AS double) <> 0), false)"


def as_amount(value: str) -> str:
    """Convert the value to a monetary amount, returning null if it cannot be converted.

    Missing, null and empty values become 0, true becomes 1, and non-empty strings must be numeric.
    """
    text = as_text(value)
    parsed_number = f"IF({text} RLIKE r'{NUMERIC_STRING_PATTERN}', try_cast(replace({text}, '_', '') AS double), NULL)"
    return (
        f"coalesce(IF({is_string(value)}, {parsed_number}, try_cast({value} AS double)),"
        f" IF({value} IS NULL OR is_variant_null({value}) OR {is_empty(value)}, 0D, NULL))"
    )


def strict_cast(value: str, target_type: str) -> str:
    """Cast the value to string, double, bigint or timestamp, returning null if its JSON type is incompatible."""
    text = f"IF({is_string(value)}, {as_text(value)}, NULL)"
    number = f"IF({is_number(value)}, {value}, NULL)"
    integer = f"try_cast({number} AS bigint)"
    return {
        "string": text,
        "double": f"try_cast({number} AS double)",
        "bigint": f"IF({integer} = try_cast({value} AS double), {integer}, NULL)",
        "timestamp": parse_timestamp(as_text(value)),
    }[target_type]
