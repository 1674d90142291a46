"""Corpus-wide passage deduplication using sliding windows of lines.

A window is a sequence of consecutive non-blank lines, compared after trimming whitespace. Every
occurrence after the first is a duplicate, so each document only needs the indices of its windows
that are first occurrences. These come from one partial aggregation. Windows are never used as a
join key, so even a passage shared by a third of the corpus causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.llm.expressions import digest
from chartlab.operators.columns import bind_once, with_column_once

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove from each `text` the lines covered by a previously seen window of `width` lines.

    Occurrences are ordered by `doc_id`, then by position in the text. Overlapping or adjacent
    duplicate windows are merged into spans, which include any blank lines inside them. All rows
    and columns are returned, with the updated `text` and with `removed_spans`, the zero-based
    `first` and `last` line index of each span. An existing `removed_spans` column is overwritten.

    Null texts and texts with fewer than `width` lines are unchanged. Null ids sort first. Rows
    with the same id but different texts are ordered by text hash; rows with the same id and text
    are treated as one document and get the same result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    rows = docs.select(_identity().alias("document"), F.struct("*").alias("row"))
    rows = rows.join(
        _find_first_occurrences(docs, width).hint("shuffle_hash"), "document", "left"
    )
    lines = F.split("row.text", "\n")
    spans = bind_once(
        _non_blank_indices(lines),
        lambda indices: _repeated_spans(indices, F.col("firsts"), width),
    )
    with_spans = with_column_once(rows, "spans", spans)
    text = F.when(F.size("spans") > 0, _remove_spans(lines, F.col("spans"))).otherwise(
        F.col("row.text")
    )
    updated_row = (
        F.col("row").withField("text", text).withField("removed_spans", F.col("spans"))
    )
    return with_spans.select(updated_row.alias("row")).select("row.*")


def _identity() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _trim(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _window_starts(lines: Column, width: int) -> Column:
    """Return the lines that start a full window."""
    return F.slice(lines, 1, F.greatest(F.size(lines) - width + 1, F.lit(0)))


def _find_first_occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Return, per `document`, the indices of its windows that are first occurrences (`firsts`)."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, start: Column) -> Column:
            return digest(
                first_line, *(lines[start + offset] for offset in range(1, width))
            )

        return F.transform(_window_starts(lines, width), hash_window)

    lines = F.array_remove(F.transform(F.split("text", "\n"), _trim), "")
    windows = docs.select(
        _identity().alias("document"), bind_once(lines, hash_windows).alias("windows")
    ).select("document", F.posexplode_outer("windows").alias("number", "window"))
    first_seen = windows.groupBy("window").agg(
        F.min(F.struct("document", "number")).alias("first")
    )
    return first_seen.groupBy("first.document").agg(
        F.collect_list("first.number").alias("firsts")
    )


def _non_blank_indices(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    indices = F.transform(lines, lambda line, i: F.when(_trim(line) != "", i))
    return F.coalesce(F.array_compact(indices), F.array())


def _repeated_spans(line_indices: Column, first_seen: Column, width: int) -> Column:
    """Return the line spans covered by windows whose index is not in `first_seen`."""

    def merge_windows(duplicates: Column) -> Column:
        def is_span_boundary(window: Column, neighbor_index: Column) -> Column:
            return F.coalesce(
                F.abs(window - F.get(duplicates, neighbor_index)) > width, F.lit(True)
            )

        return F.zip_with(
            F.filter(duplicates, lambda window, i: is_span_boundary(window, i - 1)),
            F.filter(duplicates, lambda window, i: is_span_boundary(window, i + 1)),
            lambda first, last: F.struct(
                line_indices[first].alias("first"),
                line_indices[last + width - 1].alias("last"),
            ),
        )

    windows = F.transform(_window_starts(line_indices, width), lambda _, i: i)
    return bind_once(
        F.sort_array(F.array_except(windows, F.coalesce(first_seen, F.array()))),
        merge_windows,
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside the given spans."""

    def get_retained_segments(lines: Column) -> Column:
        def get_lines_between(prev_end: Column, next_start: Column) -> Column:
            # Avoid `slice`, which would copy all lines for each segment.
            indices = F.filter(
                F.sequence(prev_end + 1, next_start), lambda i: i < next_start
            )
            return F.transform(indices, lambda i: lines[i])

        prev_ends = F.array_prepend(spans["last"], -1)
        return F.zip_with(
            prev_ends, F.array_append(spans["first"], F.size(lines)), get_lines_between
        )

    return F.array_join(F.flatten(bind_once(lines, get_retained_segments)), "\n")
