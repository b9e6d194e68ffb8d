"""Extract the object under one top-level key from JSON documents that each fit in a row.

Spark's JSON parser interns every key, which takes three quarters of the parse time when the keys are
millions of distinct ids. To avoid this, `"123": "Yes"` is rewritten as `"<marker>": "123 Yes"` before parsing
and split back into key and value afterwards. The rewrite does not affect whether a document is valid JSON.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardlake.functions.json_text import (
    parsed_content,
    is_valid_object,
    parse_object,
    generate_sentinel_key,
    strip_bom,
)

_MARKER = generate_sentinel_key()
_NUMBERED_STRING = r'"(?<!\\")(\d++)"[ \t\r\n]*+:[ \t\r\n]*+"'


def parse_member(documents: DataFrame, member: str) -> DataFrame:
    """Parse `file_text` and replace it with the columns `blank`, `well_formed` and `entries`.

    `entries` holds the object under the last top-level key named `member`, for use by `explode_entries`.
    It is null if the text is not a well-formed JSON object, or if the member is missing or not an object.
    """
    rewritten_json = (
        f"""regexp_replace(file_text, r'{_NUMBERED_STRING}', '"{_MARKER}":"$1 ')"""
    )
    valid_as_map = is_valid_object("_as_map")
    valid_as_text = is_valid_object("_as_text")
    # Reparse only documents that fail the map schema, to distinguish a syntax error from a member of the wrong type.
    fallback_parse = f"CASE WHEN NOT {valid_as_map} THEN {parse_object(rewritten_json, f'struct<`{member}`:string>')} END"
    last_is_object = (
        f"{valid_as_text} AND startswith({parsed_content('_as_text')}.`{member}`, '{{')"
    )
    return (
        documents.withColumn("file_text", expr(strip_bom("file_text")))
        .withColumn(
            "_as_map",
            expr(
                parse_object(rewritten_json, f"struct<`{member}`:map<string,string>>")
            ),
        )
        .withColumn("_as_text", expr(fallback_parse))
        .selectExpr(
            "* EXCEPT (file_text, _as_map, _as_text)",
            r"file_text NOT RLIKE r'\S' AS blank",
            f"{valid_as_map} OR {valid_as_text} AS well_formed",
            f"CASE WHEN {valid_as_map} OR {last_is_object} THEN map_entries({parsed_content('_as_map')}.`{member}`) END AS entries",
        )
    )


def explode_entries(parsed_df: DataFrame, outer: bool = False) -> DataFrame:
    """Explode `entries` into one row per `key` and `value`, preserving duplicate keys.

    Values are expected to be scalars; the text of a nested object or array is only reliable for identifying its type.
    With `outer`, a document without entries produces one row with a null key.
    """
    is_marker_key = f"key = '{_MARKER}'"
    # With a plain `inline`, Catalyst would infer an "is not empty" filter that parses the text again.
    entries = parsed_df.drop("blank", "well_formed").selectExpr(
        "inline_outer(entries)", "*"
    )
    return (entries if outer else entries.filter("key IS NOT NULL")).selectExpr(
        f"if({is_marker_key}, substring_index(value, ' ', 1), key) AS key",
        f"if({is_marker_key}, substr(value, instr(value, ' ') + 1), value) AS value",
        "* EXCEPT (key, value, entries)",
    )


def member_entries(documents: DataFrame, member: str) -> DataFrame:
    """Return one row per entry of `member`, with its `key`, its `value` and the document's other columns."""
    return explode_entries(parse_member(documents, member))
