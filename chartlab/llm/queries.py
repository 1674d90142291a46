"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm import bpe, packing
from chartlab.llm.backoff import compute_stupid_backoff_scores
from chartlab.llm.embedding_dedup import group_similar_embeddings
from chartlab.llm.fingerprints import BottomK, to_hex
from chartlab.llm.licenses import detect_licenses
from chartlab.llm.line_dedup import remove_repeated_lines
from chartlab.llm.near_dedup import group_near_duplicates
from chartlab.llm.quality import classify_quality
from chartlab.llm.tables import load, trusted_ids
from chartlab.llm.urls import Rule, filter_urls
from chartlab.llm.wordwise import get_vocabulary_path
from chartlab.sources.tables import spread

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT, SEQUENCE_LENGTH = 2, 1024
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its `kept` flag."""
    return classify_quality(
        _load_repartitioned_documents(spark, data_dir), trusted_ids(spark, data_dir)
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score from leave-one-out trigram counts."""
    return compute_stupid_backoff_scores(_load_repartitioned_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line passages, returning each text and its removed spans."""
    return remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and estimated distinct shingle count."""
    bottom_k, sketch_col = BottomK(), F.col("sketch")
    docs = load(spark, data_dir, "documents").withColumn(
        "sketch", bottom_k.sketch(F.col("text"))
    )
    return docs.select(
        "doc_id",
        to_hex(sketch_col).alias("fingerprint"),
        bottom_k.n_shingles(sketch_col).alias("n_shingles"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return detect_licenses(load(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched URLs."""
    return filter_urls(load(spark, data_dir, "pages"), URL_RULES)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    return group_near_duplicates(
        load(spark, data_dir, "documents"), width=3, percent=85
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as BPE token ids."""
    return bpe.encode(
        _load_repartitioned_documents(spark, data_dir), get_vocabulary_path(RANKS_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    docs = _load_repartitioned_documents(spark, data_dir)
    return bpe.encode(docs, get_vocabulary_path(RANKS_FILE), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence, and its checksum."""
    return pack_documents(
        _load_repartitioned_documents(spark, data_dir), keep_ids=False
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each sequence's token ids and piece offsets."""
    return packing.assemble_sequences(
        pack_documents(_load_repartitioned_documents(spark, data_dir), keep_ids=True)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, and its group."""
    return group_similar_embeddings(load(spark, data_dir, "embeddings"), threshold=0.93)


def pack_documents(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Split and pack documents with the production tokenizer, adding `ids_crc32` to each piece."""
    tokenizer_file = get_vocabulary_path(TOKENIZER_FILE)
    pieces = packing.split_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces if keep_ids else pieces.drop("ids"), SEQUENCE_LENGTH)


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning if the input is too small to use all cores."""
    return spread(load(spark, data_dir, "documents"))
