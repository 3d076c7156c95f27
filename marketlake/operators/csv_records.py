"""Reassemble CSV records with line breaks in quoted fields, in parallel within a file.

Each file split is parsed speculatively for both start states: inside and outside quotes. Only the
per-split summaries are combined to resolve each split's actual start state and record offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    inline,
    last,
    lit,
    max_by,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from marketlake.functions.csv import ends_in_quotes
from marketlake.operators.joins import lookup
from marketlake.storage import materialize

SPLIT_KEY = ["file_id", "split"]


def separate_multiline_files(lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of files without multiline records, and those of the rest (or None).

    A file counts as multiline if any of its lines leaves a quote open (``opens``).
    """
    multiline_files = materialize(
        lines.filter("opens").select("file_id").distinct(), "csv-files"
    )
    if multiline_files.isEmpty():
        return lines, None
    return tuple(
        lookup(lines, multiline_files, ["file_id"], how)
        for how in ("left_anti", "left_semi")
    )


def assemble_multiline_records(lines: DataFrame, *file_columns: str) -> DataFrame:
    """Merge lines into records of ``file_id``, ``line_no``, ``line_text`` and ``file_columns``.

    Each input line has ``file_id``, ``split``, its ``read_order`` in that split, ``line_text``, and
    ``opens``, the result of ``ends_in_quotes``. If a quote is still open at the end of a file, each
    line of the unterminated record becomes a separate record with an unclosed quote.
    """
    line_states = materialize(_track_quote_state(lines), "csv-lines")
    resolved_state = col("cases")[col("entry.inside")]
    line_no = (
        col("entry.records") + resolved_state["records"] + resolved_state["inside"]
    )
    numbered = lookup(
        line_states, _compute_split_start_states(line_states), SPLIT_KEY
    ).withColumn("line_no", line_no)

    is_closed = col("line_no") <= col("whole_records")
    sorted_lines = sort_array(collect_list(struct("split", "read_order", "line_text")))
    closed_records = (
        numbered.filter(is_closed)
        .groupBy("file_id", "line_no", *file_columns)
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    text = col("line_text")
    text_with_open_quote = concat(lit('"'), replace(text, lit('"'), lit('""')))
    unclosed_records = numbered.filter(~is_closed).withColumns(
        {
            "line_no": col("entry.lines") + resolved_state["lines"],
            "line_text": when(col("opens"), text).otherwise(text_with_open_quote),
        }
    )
    columns = ("file_id", "line_no", "line_text", *file_columns)
    return closed_records.select(*columns).union(unclosed_records.select(*columns))


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``cases``: the state after each line if its split starts outside, or inside, quotes.

    A state holds whether a quote is open and the running counts of completed records and lines in
    the split. Each line preserves the quote state, toggles it, or resets it to a fixed value. The
    current quote state is therefore that of the last reset (or the start of the split), flipped
    once for each toggle since.
    """
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("read_order")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opens_quote = col("opens")
    stays_quoted = col("stays")
    annotated = lines.withColumn(
        "stays", ends_in_quotes(col("line_text"), began_in_quotes=True)
    )
    annotated = annotated.withColumn(
        "flips", count_if(opens_quote & ~stays_quoted).over(running_window)
    )
    reset_offset = when(
        opens_quote == stays_quoted, opens_quote.cast("int") + col("flips")
    )
    annotated = annotated.withColumn(
        "settled", last(reset_offset, ignorenulls=True).over(running_window)
    )

    def compute_state(starts_in_quotes: int) -> Column:
        in_quotes = (
            (coalesce("settled", lit(starts_in_quotes)) + col("flips")) % 2
        ).cast("int")
        return _build_quote_state(
            in_quotes,
            count_if(in_quotes == 0).over(running_window),
            count("*").over(running_window),
        )

    return annotated.select(
        *lines.columns, array(compute_state(0), compute_state(1)).alias("cases")
    )


def _compute_split_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each split's start state and the number of closed records in its file."""

    def append_next_state(states: Column, split: Column) -> Column:
        start_state = element_at(states, -1)
        local_state = split["cases"][start_state["inside"]]
        end_state = _build_quote_state(
            local_state["inside"],
            *(start_state[name] + local_state[name] for name in ("records", "lines"))
        )
        return array_append(states, end_state)

    split_summaries = line_states.groupBy(*SPLIT_KEY).agg(
        max_by("cases", "read_order").alias("cases")
    )
    files = split_summaries.groupBy("file_id").agg(
        sort_array(collect_list(struct("split", "cases"))).alias("splits")
    )
    zero = lit(0).cast("long")
    states = aggregate(
        "splits", array(_build_quote_state(lit(0), zero, zero)), append_next_state
    )
    start_states = transform(
        "splits",
        lambda split, index: struct(
            split["split"].alias("split"), col("states")[index].alias("entry")
        ),
    )
    closed_record_count = element_at("states", -1)["records"].alias("whole_records")
    return files.withColumn("states", states).select(
        "file_id", inline(start_states), closed_record_count
    )


def _build_quote_state(
    in_quotes: Column, record_count: Column, line_count: Column
) -> Column:
    return struct(
        in_quotes.alias("inside"),
        record_count.alias("records"),
        line_count.alias("lines"),
    )
