"""Tests for license detection against a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from chartlab.llm import queries
from chartlab.llm.license_texts import PHRASES, Template
from chartlab.llm.licenses import detect_licenses, find_template_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, get_physical_plan, values

MENTION_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels"]


def mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("percent", [35, 70, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        Template(f"t{n}", "any", generate_text(rng, rng.randrange(1, 25), 40))
        for n in range(15)
    ]
    docs = [
        [generate_text(rng, rng.randrange(1, 50), 60) for _ in range(4)]
        for _ in range(60)
    ]
    expected = [
        (doc_id, block_idx, template_idx, len(template_words & {*block.split()}))
        for doc_id, blocks in enumerate(docs)
        for block_idx, block in enumerate(blocks)
        for template_idx, template_words in enumerate(
            {*template.text.split()} for template in templates
        )
        if 100 * len(template_words & {*block.split()}) >= percent * len(template_words)
    ]
    result_df = find_template_matches(
        documents(spark, map(".\n".join, docs)), templates, percent
    )
    assert (
        expected
        and values(result_df, "doc_id", "block", "template", "overlap") == expected
    )


def test_labels_notices_by_closest_template(spark):
    labels = {
        "# Permission is hereby granted, free of charge, to any person obtaining a\r\n# copy of"
        " this work and associated documentation files, to deal in the\r\n# work freely.": "",
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy\n# of this"
        " software and associated documentation files, to deal in the\n# Software without"
        " restriction.": "mit",
        "Licensed under the GNU Lesser General Public License.": "lgpl",
        "Licensed under CC BY-SA 4.0.\nAll rights reserved": "all-rights-reserved,cc-by,cc-by-sa",
        "All of us.\nOur rights\n\nreserved seats": "",
        "GNU general\nPUBLIC_license; cc cc by by, mit license": "cc-by,gpl,mit",
        "mit\u00a0license, MİT license, admit license, apache licenses, gnu general": "",
        "x " * 300_000 + "Apache License": "apache",
    } | dict.fromkeys(EDGE_CASE_TEXTS, "")
    docs_df = with_clashing_columns(documents(spark, labels))
    actual = collect_dicts(detect_licenses(docs_df).orderBy("doc_id"))
    assert [row["labels"] for row in actual] == list(labels.values())
    assert [tuple(row[name] for name in MENTION_COLUMNS) for row in actual] == list(
        map(mentions, labels)
    )
    assert [row["score"] for row in actual[:3]] == [0, pytest.approx(0.92, abs=0.01), 1]


def test_block_keeps_each_notice_not_subsumed_by_another(spark):
    # These notices are synthetic test data.
    labels = {
        "Licensed under the GNU Lesser General Public License or the GNU Affero General Public"
        " License": "agpl,lgpl",
        "Licensed under Creative Commons Attribution-ShareAlike or"
        " Attribution-NoDerivatives": "cc-by-nd,cc-by-sa",
        "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
        "It is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation": "gpl",
    }
    notice = "Licensed under Creative Commons Attribution"
    duplicate_id_rows = [(9, notice), (9, f"{notice}-ShareAlike")]
    actual = collect_dicts(
        detect_licenses(documents(spark, labels, *duplicate_id_rows)).orderBy("doc_id")
    )
    assert [row["labels"] for row in actual] == [
        *labels.values(),
        *["cc-by,cc-by-sa"] * 2,
    ]
    assert {row["score"] for row in actual} == {1}


def test_returns_one_result_per_input_row(spark):
    docs_df = documents(spark, [], *[(None, "under the BSD license"), (1, "cc by")] * 2)
    actual = values(detect_licenses(docs_df), "doc_id", "labels")
    assert actual == [(None, "bsd")] * 2 + [(1, "cc-by")] * 2
    assert detect_licenses(docs_df.limit(0)).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="need words"):
        find_template_matches(documents(spark, []), [Template("none", "none", "...")])


def test_scans_sample_without_python_udfs(spark, samples):
    result_df = queries.license_scan(spark, str(samples / "sf0.01"))
    rows = sample_rows(samples, "documents", "sf0.01")
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result_df)
    )
    expected = sorted((row["doc_id"], *mentions(row["text"])) for row in rows)
    assert values(result_df, "doc_id", *MENTION_COLUMNS) == expected
