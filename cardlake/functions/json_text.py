"""SQL expression builders for strict parsing of whole JSON documents, given column names.

On its own, `from_json` ignores anything after the first value and returns partial results for a
malformed document. Corrupt input must be rejected entirely, so the document is wrapped in an
envelope with a trailing sentinel field that is only reached when the text is exactly one JSON value.
"""

import secrets

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def generate_sentinel_key() -> str:
    """Generate a key for sentinel fields. It is random so that input data cannot collide with it."""
    return f"k{secrets.token_hex(7)}"


_END_SENTINEL = generate_sentinel_key()


def strip_bom(text_col: str) -> str:
    return f"if(startswith({text_col}, '\ufeff'), substr({text_col}, 2), {text_col})"


def parse_object(text_col: str, schema: str) -> str:
    """Parse a JSON object. Store the result in a column and pass its name to `is_valid_object` and `parsed_content`."""
    envelope = f"""'{{"documents":[' || {text_col} || '],"{_END_SENTINEL}":true}}'"""
    return f"from_json({envelope}, 'documents array<{schema}>, {_END_SENTINEL} boolean, error string', {_STRICT_OPTIONS})"


def is_valid_object(parsed_col: str) -> str:
    """Check that the text was a single well-formed object matching the schema. Never evaluates to null."""
    is_single_object = (
        f"size({parsed_col}.documents) = 1 AND {parsed_content(parsed_col)} IS NOT NULL"
    )
    return f"(({parsed_col}.error IS NULL AND {parsed_col}.{_END_SENTINEL} AND {is_single_object}) IS TRUE)"


def parsed_content(parsed_col: str) -> str:
    """Extract the parsed object, which may be partial for invalid input. Maps retain duplicate keys."""
    return f"get({parsed_col}.documents, 0)"
