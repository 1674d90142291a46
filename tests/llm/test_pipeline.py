"""Tests for each pipeline stage on synthetic cases, and end to end on the sample dataset."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartlab.checkpoints import get_checkpoint_dir, stored
from chartlab.llm.queries import TOKENIZER_FILE
from chartlab.llm.tables import SCHEMAS
from chartlab.llm.wordwise import get_vocabulary_path
from tests.llm.corpus import generate_text, sample_rows, with_clashing_columns
from tests.support import to_arrow_table, collect_dicts, create_df, values


@pytest.fixture
def labelled_dir(tmp_path):
    labels = [(doc_id, 1, 0) for doc_id in range(20)] + [(100, None, None)]
    pq.write_table(
        to_arrow_table(labels, SCHEMAS["labels"]), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_quality_stage_retains_little_checkpoint_data(spark, labelled_dir):
    rng = random.Random(2)
    rows = [(i, generate_text(rng, 5000, 5000), "en", None, None) for i in range(40)]
    checkpoint_dir = Path(get_checkpoint_dir(spark), "chartlab")
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    docs_df = create_df(spark, rows, SCHEMAS["documents"])
    assert corpus_pipeline.drop_low_quality(
        spark, docs_df, labelled_dir
    ).count() == len(rows)
    retained_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < retained_bytes < sum(len(row[1]) for row in rows) / 10


def test_each_stage_removes_only_its_target_cases(spark, labelled_dir):
    rng = random.Random(1)
    clean_texts = {
        i: "\n".join(generate_text(rng, 60) for _ in range(4)) for i in range(50)
    }
    single_line = generate_text(rng, 300)
    unique_line = generate_text(rng, 50)
    injected_texts = {
        100: " ".join(f"JUNK{n}!!" for n in range(300)),
        101: clean_texts[30],
        102: f"{unique_line}\n{clean_texts[31]}",
        103: single_line,
        104: f"{single_line} w1",
        105: None,
        106: "",
        107: generate_text(rng, 60_000),
    }
    rows = [
        (i, text, text and "en", None, 7)
        for i, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[40], (None, generate_text(rng, 200), "en", "web", None)]
    docs_df = with_clashing_columns(create_df(spark, rows, SCHEMAS["documents"]))
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, labelled_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {*values(docs_df, "doc_id")} - {*values(output_df, "doc_id")}
        )
        docs_df = output_df
    assert removed_ids == [{100}, {101}, {104, None}]
    assert values(docs_df.where("n_chars <> 7"), "doc_id", "n_chars") == [
        (102, len(unique_line))
    ]

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, labelled_dir)
    tokens_by_doc = {}
    for doc_id, _, token_bytes in values(pieces_df, "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    decode = Tokenizer.from_file(get_vocabulary_path(TOKENIZER_FILE)).decode
    expected = clean_texts | {
        102: unique_line,
        103: single_line,
        105: "",
        106: "",
        107: injected_texts[107],
    }
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_corpus_returns_empty_result(spark, labelled_dir):
    pq.write_table(
        to_arrow_table([], SCHEMAS["documents"]), f"{labelled_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, labelled_dir).isEmpty()


def test_removes_low_quality_and_duplicate_documents_from_sample(spark, samples):
    kept_ids = {
        row["doc_id"]
        for row in collect_dicts(corpus_pipeline.run(spark, str(samples / "sf0.001")))
    }
    texts = {row["doc_id"]: row["text"] for row in sample_rows(samples, "documents")}
    low_quality_ids = {
        row["doc_id"] for row in sample_rows(samples, "labels") if not row["quality"]
    }
    assert (
        len({texts[doc_id] for doc_id in kept_ids}) == len(kept_ids) >= 0.7 * len(texts)
    )
    assert len(low_quality_ids & kept_ids) <= len(low_quality_ids) / 2
