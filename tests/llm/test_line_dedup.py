"""Tests for line deduplication against a sequential sliding-window reference implementation."""

import random
import re

import pytest

from chartlab.llm import queries
from chartlab.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, get_physical_plan, values


def reference_line_dedup(texts, width=3):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        trimmed = [line.strip(" \t\r\x0b\x0c") for line in lines]
        nonblank_indices = [i for i, line in enumerate(trimmed) if line]
        removed_indices = set()
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(trimmed[i] for i in nonblank_indices[start : start + width])
            if window in seen:
                removed_indices.update(nonblank_indices[start : start + width])
            seen.add(window)
        for prev_idx, next_idx in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_idx, next_idx} <= removed_indices:
                removed_indices.update(range(prev_idx, next_idx))
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_on_random_lines(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", " a\r", "d e", "d", "e f", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {n % 4 or n}" for n in range(400_000))]
    result_df = remove_repeated_lines(documents(spark, texts), width)
    assert values(result_df, "doc_id", "text") == [
        *enumerate(reference_line_dedup(texts, width))
    ]


def test_overlapping_windows_merge_into_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny\nb\nc\nd",
        "a\nb",
        "k\nk\nk\nk\nk",
        "a\nb\nc",
    ]
    actual = collect_dicts(
        remove_repeated_lines(documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == ["a\nb\nc\nd", "x\ny", "a\nb", "k", ""]
    spans = [[tuple(span.values()) for span in row["removed_spans"]] for row in actual]
    assert spans == [[], [(1, 5), (7, 9)], [], [(1, 4)], [(0, 2)]]


def test_rows_with_null_or_duplicate_ids_preserve_extra_columns(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "d\ne\nf\ng"),
        (None, "d\ne\nf"),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, [], *rows))
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    expected = [
        (None, None),
        (None, "d\ne\nf"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "g"),
    ]
    assert values(result_df, "doc_id", "text") == expected
    assert values(result_df, "row", "firsts") == [("extra", "extra")] * 5
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()


def test_deduplicates_sample_without_python_udfs(spark, samples):
    rows = sorted(
        sample_rows(samples, "documents", "sf0.01"), key=lambda row: row["doc_id"]
    )
    result_df = queries.line_dedup(spark, str(samples / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    texts = [text for _, text in values(result_df, "doc_id", "text")]
    assert texts == list(reference_line_dedup(row["text"] for row in rows))
