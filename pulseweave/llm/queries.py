"""Queries that run each corpus operator on a full table with standard parameters. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pulseweave.llm import quality
from pulseweave.llm.corpus import to_utf8_bytes, load, resolve_tokenizer_path
from pulseweave.llm.mixing import plan_mix, round_robin_weights
from pulseweave.llm.packing import plan_sequences
from pulseweave.llm.secret_scan import find_secrets
from pulseweave.llm.sharding import write_shards
from pulseweave.llm.simhash import find_near_duplicate_groups
from pulseweave.llm.substring_dedup import remove_repeated_passages
from pulseweave.llm.token_counts import Vocabulary, count_tokens
from pulseweave.llm.tokenizing import tokenize_documents
from pulseweave.llm.top_k import quantize, top_k
from pulseweave.llm.toxicity import learn_lexicon, score_toxicity
from pulseweave.sources.workspace import create_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
BASE_SECRET_KINDS = ("assign", "access", "hex")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by integer inner product."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each document chunk."""
    chunks = tokenize_documents(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        end_id=1,
    )
    return plan_sequences(chunks, SEQUENCE_TOKENS)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits, and results under the base and standard policies."""
    ledger = quality.apply_policy(
        quality.compute_quality_metrics(_load_texts(spark, data_dir)),
        quality.STANDARD_POLICY,
    )
    return ledger.select(
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        *quality.METRIC_COLUMNS[5:],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes and return each document's removal counts and a digest of the remainder."""
    n_bytes = length(to_utf8_bytes()).cast("long")
    return remove_repeated_passages(_load_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels, holding out 20% for evaluation."""
    docs = _load_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(
        docs, learn_lexicon(docs, load(spark, data_dir, "labels").filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _load_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the pieces and scores of the 32k vocabulary as a unigram model."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return count_tokens(_load_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings of the base kinds, plus the spans of all findings."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def filter_plaintext(*kinds: str) -> Column:
        return F.filter(
            "secrets", lambda secret: secret.kind.isin(*kinds) & (secret.layers == "")
        )

    return find_secrets(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_plaintext(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_plaintext(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's word contribution to a mix sized at 150% of the corpus, with round-robin source weights 5, 2, 1."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), share=1.5, max_copies=2
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB of text and read back their shard assignments."""
    sharded_docs = write_shards(
        load(spark, data_dir, "documents"),
        f"{create_scratch_path(spark, 'shards')}/shards",
    )
    return sharded_docs.select("doc_id", "n_bytes", "shard", "depth")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")
