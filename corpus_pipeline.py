"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous one and is materialized as Parquet, so losing an executor does
not recompute completed stages. Null, empty and very long texts, null ids and sources, duplicate rows and empty
tables are handled as documented by each operator: the first stage drops texts without words, and the second
removes duplicate rows. Extra columns of any name are passed through up to the last stage.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseweave.llm import quality
from pulseweave.llm.corpus import load, resolve_tokenizer_path
from pulseweave.llm.mixing import mix, round_robin_weights
from pulseweave.llm.packing import plan_sequences
from pulseweave.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from pulseweave.llm.secret_scan import redact_secrets
from pulseweave.llm.simhash import drop_near_duplicates
from pulseweave.llm.tokenizing import tokenize_documents
from pulseweave.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster of SimHashes linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute the length of the redacted texts, keeping all documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight to 150% of the input word count, with at most two copies per document."""
    return mix(docs, round_robin_weights(SOURCE_WEIGHTS), share=1.5, max_copies=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and assign each chunk a position in the training sequences."""
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, end_id=1
    )
    return plan_sequences(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
