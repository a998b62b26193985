"""SQL expression builders for splitting delimited lines, validating numbers and trimming text."""

from __future__ import annotations

# For both numeric and categorical fields, whitespace is any character up to U+0020.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_PADDING_CHARACTERS = f"CAST(X'{bytes(range(0x21)).hex()}' AS string)"

# Numeric formats used in the extracts. Spark's casts are more lenient, accepting ' 7', 'inf', '1d'.
_INT_PATTERN = r"[+-]?+\d++"
_DOUBLE_PATTERN = rf"{_PADDING_PATTERN}[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{_PADDING_PATTERN}"


def split_fields(line: str, separator: str) -> str:
    """Split a line on every separator, dropping trailing empty fields and removing quotes."""
    trimmed = f"if(endswith({line}, '{separator}'), trim(TRAILING '{separator}' FROM {line}), {line})"
    return f"""split(replace({trimmed}, '"', ''), r'\\{separator}', -1)"""


def count_fields(line: str, separator: str) -> str:
    """Count the fields in a line. An empty line has one; a line of only separators has none."""
    only_separators = rf"{line} RLIKE r'\A\{separator}++\z'"
    return f"if({only_separators}, 0, size({split_fields(line, separator)}))"


def is_int(text: str, data_type: str = "int") -> str:
    """Check whether text is an optionally signed ASCII integer that fits in `data_type`."""
    return rf"({text} RLIKE r'\A{_INT_PATTERN}\z' AND try_cast({text} AS {data_type}) IS NOT NULL)"


def is_double(text: str) -> str:
    """Check whether text is a finite decimal number, with optional exponent and padding."""
    return rf"({text} RLIKE r'\A{_DOUBLE_PATTERN}\z' AND abs(try_cast({text} AS double)) < double('inf'))"


def trimmed_or_null(text: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return f"nullif(trim(BOTH {_PADDING_CHARACTERS} FROM {text}), '')"
