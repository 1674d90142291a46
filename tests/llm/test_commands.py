"""Tests for the corpus operator CLI."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chartlab.llm.__main__ import COMMANDS, main
from chartlab.llm.queries import END_OF_DOCUMENT
from chartlab.llm.tables import SCHEMAS
from tests.support import to_arrow_table


@pytest.fixture
def run(spark, tmp_path):
    texts = ["one short text", "One  short text", None]
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    pq.write_table(
        to_arrow_table(rows, SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )

    def run_command(command):
        main([command, str(tmp_path), str(tmp_path / command)])
        return pq.read_table(tmp_path / command).to_pylist()

    return run_command


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_fingerprint_writes_output_and_refuses_to_overwrite(run):
    actual = {
        row["doc_id"]: (row["fingerprint"], row["n_shingles"])
        for row in run("fingerprint")
    }
    assert actual[0] == actual[1] != actual[2] == ("", 0)
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint")


def test_packed_sequence_concatenates_document_token_ids(run):
    tokens_by_doc = {
        row["doc_id"]: [*row["ids"], END_OF_DOCUMENT] for row in run("tokenize")
    }
    (sequence,) = run("pack")
    expected = [
        token_id for doc_id in sequence["doc_ids"] for token_id in tokens_by_doc[doc_id]
    ]
    assert sorted(sequence["doc_ids"]) == sorted(tokens_by_doc)
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == expected
