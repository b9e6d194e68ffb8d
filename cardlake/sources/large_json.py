"""Read the entries of one top-level member from JSON files of any size.

Small files are parsed whole. Large files are split so that no task loads an entire file:

1. Scan the file as comma-delimited fragments, which Spark splits like lines, and concatenate
   consecutive fragments into chunks.
2. Derive the parser state at the start of each chunk from running totals of quotes and brackets. A chunk
   that starts outside a string begins a new piece, so only individual strings must be loaded whole.
3. Pad each piece into a standalone JSON document and validate it with the standard parser.
4. If all pieces of a file are well-formed, return the entries of those that belong to the member.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    expr,
    last,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from cardlake.functions.json_text import generate_sentinel_key
from cardlake.operators.json_members import parse_member
from cardlake.sources.documents import read_documents, with_delivery_date
from cardlake.workspace import materialise

WHOLE_FILE_BYTES = 32 * 1024 * 1024
# About 100 kB of labels; a task buffers up to 128 chunks before Spark spills them. The value is prime
# so that a repeating layout cannot put every chunk boundary inside a string.
CHUNK_FRAGMENTS = 4001
# One bit per nesting level distinguishes arrays from objects. Deeper chunks stay in the preceding piece.
_MAX_DEPTH = 62

# Sentinel key for the placeholder members that replace the text before and after a piece.
_CUT_MARKER = generate_sentinel_key()


def read_member(
    spark: SparkSession,
    folder: str,
    member: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder's files in the output format of `parse_member`. A large file's entries span multiple rows."""
    parsed_df = parse_member(read_documents(spark, folder, whole_file_bytes), member)
    if _read_fragments(spark, folder, whole_file_bytes).isEmpty():
        return parsed_df
    return parsed_df.unionByName(
        read_member_in_pieces(spark, folder, member, above_bytes=whole_file_bytes)
    )


def read_member_in_pieces(
    spark: SparkSession,
    folder: str,
    member: str,
    above_bytes: int = 0,
    chunk_fragments: int = CHUNK_FRAGMENTS,
) -> DataFrame:
    """Read `member` from files larger than `above_bytes` without loading an entire file in any task."""
    chunks = materialise(
        _build_chunks(_read_fragments(spark, folder, above_bytes), chunk_fragments),
        large_rows=True,
    )
    pieces = materialise(_parse_pieces(chunks, member), large_rows=True)
    file_validity = pieces.groupBy("file_name").agg(
        bool_and("well_formed").alias("well_formed")
    )
    return (
        chunks.groupBy("file_name", "delivery_date")
        .agg(expr("count(*) = 1 AND bool_and(blank) AS blank"))
        .join(file_validity, "file_name", "left")
        .fillna({"well_formed": False})
        .transform(_with_entries, pieces, member)
    )


def _read_fragments(spark: SparkSession, folder: str, above_bytes: int) -> DataFrame:
    return spark.read.text(folder, lineSep=",").filter(
        f"_metadata.file_size > {above_bytes}"
    )


def _concat_in_order(order_col: str, text: str) -> Column:
    return expr(
        f"array_join(sort_array(collect_list(struct({order_col}, {text}))).{text}, ',') AS text"
    )


def _count(text: str, character: str) -> Column:
    return expr(f"length({text}) - length(replace({text}, '{character}'))")


def _build_chunks(fragments: DataFrame, size: int) -> DataFrame:
    """Build chunks of up to `size` consecutive fragments, with their unescaped quotes and brackets in `marks`."""
    indexed_df = with_delivery_date(fragments).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size",
        "delivery_date",
        f"struct(_metadata.file_block_start, monotonically_increasing_id() div {size} AS run) AS chunk",
        "monotonically_increasing_id() AS position",
        "value",
    )
    structural_chars = regexp_replace("text", r'(?s)\\.|[^"{}\[\]\\]++', "")
    return (
        indexed_df.groupBy("file_name", "file_size", "delivery_date", "chunk")
        .agg(_concat_in_order("position", "value"))
        .withColumn("marks", replace(structural_chars, lit('""')))
        .withColumn(
            "opens_string", col("text").rlike(r'(?s)\A(?:[^"\\]++|\\.)*+"\s*+[^,:}\]]')
        )
        .selectExpr(
            "*", "octet_length(text) + 1 AS bytes", r"text NOT RLIKE r'\S' AS blank"
        )
    )


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return the chunks of files with balanced quotes and brackets. At split points, `cut` lists the open brackets.

    The window functions use only each chunk's quotes and brackets, never its full text.
    """
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("chunk")

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(ordered_window) - col(col_name)

    def sum_over_file(col_name: str) -> Column:
        return F.sum(col_name).over(file_window)

    unquoted_brackets = regexp_replace(
        expr("""if(in_string, '"', '') || marks"""), r'"[^"]*+"?', ""
    )
    # Opening or closing an array toggles the bit for its nesting level.
    level = "state.depth - int(bracket IN (']', '}'))"
    toggle_mask_sql = f"""aggregate(
        regexp_extract_all(brackets, '.', 0),
        struct(depth, 0L AS bits),
        (state, bracket) -> struct(
            state.depth + if(bracket IN ('[', '{{'), 1, -1) AS depth,
            state.bits ^ if(bracket IN ('[', ']') AND {level} < {_MAX_DEPTH}, shiftleft(1L, int({level})), 0) AS bits
        )
    ).bits"""
    open_brackets = "transform(sequence(0, int(depth) - 1), level -> if(bit_get(arrays, level) = 1, '[', '{'))"
    split_point_sql = f"""CASE WHEN start = 0 THEN array()
        WHEN NOT in_string AND depth BETWEEN 1 AND {_MAX_DEPTH} THEN {open_brackets} END"""
    # An even number of missing quotes, or text after the document ends, would otherwise produce one huge piece.
    is_malformed = expr("in_string AND opens_string OR start > 0 AND depth < 1")
    # The text reader drops a byte-order mark and a trailing comma, so detect them from the file size.
    ends_in_comma = (col("file_size") - sum_over_file("bytes")).isin(0, 3)
    is_balanced = (sum_over_file("quotes") % 2 == 0) & (sum_over_file("deeper") == 0)
    return (
        chunks.withColumn("quotes", _count("marks", '"'))
        .withColumns(
            {
                "in_string": sum_preceding("quotes") % 2 == 1,
                "start": sum_preceding("bytes"),
            }
        )
        .withColumn("brackets", unquoted_brackets)
        .withColumn(
            "deeper",
            2 * (_count("brackets", "{") + _count("brackets", "["))
            - length("brackets"),
        )
        .withColumn("depth", sum_preceding("deeper"))
        .withColumn("flips", expr(toggle_mask_sql))
        .withColumn(
            "arrays", bit_xor("flips").over(ordered_window).bitwiseXOR(col("flips"))
        )
        .withColumn(
            "adds_up",
            is_balanced & ~ends_in_comma & ~bool_or(is_malformed).over(file_window),
        )
        .filter("adds_up")
        .withColumn("cut", expr(split_point_sql))
    )


def _assign_pieces(chunks: DataFrame) -> DataFrame:
    """Assign each chunk to a piece, with the brackets open at that piece's start (`opens`) and end (`closes`)."""
    window_sql = "OVER (PARTITION BY file_name ORDER BY chunk)"
    return _find_split_points(chunks).selectExpr(
        "file_name",
        "chunk",
        f"count(cut) {window_sql} AS piece",
        f"last(cut) IGNORE NULLS {window_sql} AS opens",
        f"coalesce(lead(cut) IGNORE NULLS {window_sql}, array()) AS closes",
    )


def _parse_pieces(chunks: DataFrame, member: str) -> DataFrame:
    """Parse each piece, assuming any value it starts inside belongs to `member`. The actual key is resolved later."""
    key = f"""if(level = 0 AND size(opens) > 1, '"{member}":', '"{_CUT_MARKER}":')"""
    head = f"array_join(transform(opens, (bracket, level) -> bracket || if(bracket = '[', '', {key})), '') || 'null,'"
    placeholder = (
        f"""if(try_element_at(closes, -1) = '[', ',null', ',"{_CUT_MARKER}":null')"""
    )
    tail = f"{placeholder} || translate(array_join(reverse(closes), ''), '[{{', ']}}')"
    documents = (
        chunks.join(_assign_pieces(chunks), ["file_name", "chunk"])
        .groupBy("file_name", "delivery_date", "piece", "opens", "closes")
        .agg(_concat_in_order("chunk", "text"))
        .withColumn(
            "file_text",
            expr(
                f"if(size(opens) > 0, {head}, '') || text || if(size(closes) > 0, {tail}, '')"
            ),
        )
    )
    keys = "if(size(opens) < 2 OR contains(text, '}') OR contains(text, ']'), json_object_keys(file_text), NULL)"
    source_keys = f"filter({keys}, (key, place) -> key != '{_CUT_MARKER}' AND (place > 0 OR size(opens) = 0))"
    return parse_member(
        documents.withColumn("own_keys", expr(source_keys)), member
    ).selectExpr(
        "file_name",
        "delivery_date",
        "piece",
        "blank",
        "well_formed",
        "entries IS NOT NULL AS has_entries",
        f"array_contains(own_keys, '{member}') AS names_member",
        "try_element_at(own_keys, -1) AS last_key",
        f"filter(entries, entry -> entry.key != '{_CUT_MARKER}') AS entries",
    )


def _with_entries(verdicts: DataFrame, pieces: DataFrame, member: str) -> DataFrame:
    """Return one row per piece of `member` in each well-formed file, and one row per file with no such piece."""
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    piece = col("piece")
    start = F.max(when(col("names_member"), piece)).over(file_window)
    continues = (piece > start) & (
        last("last_key", ignorenulls=True).over(preceding_window) == member
    )
    is_included = (
        bool_and("well_formed").over(file_window)
        & col("has_entries")
        & ((piece == start) | continues)
    )
    included_ids = pieces.select(
        "file_name", "piece", is_included.alias("counts")
    ).filter("counts")
    member_df = pieces.join(included_ids, ["file_name", "piece"], "left_semi").select(
        *verdicts.columns, "entries"
    )
    return member_df.unionByName(
        verdicts.join(included_ids, "file_name", "left_anti"), allowMissingColumns=True
    )
