"""Split a CSV line into fields.

Spark's CSV reader binds columns by position and cannot distinguish missing fields from empty ones. It is
unsuitable here because each report file has its own column order and every line must be accounted for.
"""

# A quote is an opening quote only at the start of a field; embedded quotes are escaped by doubling.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f'(?>{_QUOTED}[^,]*+|[^",][^,]*+|)'


def strip_line_ending(line: str) -> str:
    """Remove trailing carriage returns from a line."""
    return rf"trim(TRAILING '\r' FROM {line})"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes. Yields null if a quote is unterminated."""
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} || ',' RLIKE r'^(?:{_FIELD},)*+\z'
             THEN regexp_extract_all({line} || ',', r'({_FIELD}),') END"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape embedded ones. Yields null if the field is empty."""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') AND endswith({field}, '"')
             THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field} END"""
