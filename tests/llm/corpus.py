"""Small synthetic corpora and helpers for the tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words",
    "  two \n\n words  ",
    "É é\u00a0non\u2003breaking \u0085 spaces\u3000\n x",
    "nul\x00inside \x1c \x1f separators",
    "日本語のテキスト 🎵🎵 emoji\u200d👩\u200d🔬 \u212a İ",
    "it's we'll they'RE a.b,c... 3.14, 1,000 x.\n\n\ny ",
    "again again again again again again",
]
# Names that the operators use for their own intermediate columns.
_CLASHING_COLUMNS = "row document spans firsts size root bucket block model gram count digest label rule"


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 300) -> str:
    """Generate text by sampling words from a Zipf-like distribution."""
    ranks = range(1, vocab_size + 1)
    return " ".join(
        f"w{rank}" for rank in rng.choices(ranks, [1 / r for r in ranks], k=n_words)
    )


def documents(spark, texts, *extra_rows):
    """Build a multi-partition DataFrame of texts with IDs from 0 plus extra (doc_id, text) rows."""
    return create_df(spark, [*enumerate(texts), *extra_rows], TEXTS_SCHEMA).repartition(
        3, "doc_id"
    )


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate columns."""
    names = [name for name in _CLASHING_COLUMNS.split() if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def sample_rows(samples_dir, table, scale="sf0.001"):
    """Read a sample table as a list of dicts."""
    return pq.read_table(samples_dir / scale / f"{table}.parquet").to_pylist()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}
