"""Score documents for toxicity with a weighted lexicon, and learn such a lexicon from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from pulseweave.llm.corpus import nest_row, to_valid_text, unnest_row
from pulseweave.llm.lexicon import (
    LENGTH_PADDING,
    STEEPNESS,
    Lexicon,
    LexiconMatcher,
    WordNormalizer,
)
from pulseweave.llm.workers import cache_per_worker
from pulseweave.sources.workspace import staging

_STEM_LENGTHS = range(4, 10)
_MAX_TERM_LENGTH = 40
_MIN_ENRICHMENT = 4
# New terms start with a negligible weight. Log-weights are regularized by a Gaussian prior of this width.
_NEW_TERM_WEIGHT = 10.0
_PRIOR_WIDTH = 4.0
_FITTING_STEPS = 200
_SCORE_TYPE = pa.struct({"score": pa.float64(), "n_hits": pa.int64()})
_HITS_TYPE = pa.struct(
    {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32()), "words": pa.int64()}
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.5) and ``n_hits``.

    Scores depend only on the full text, so ids are ignored and duplicate rows score the same. Text with no hits,
    including null or empty text, gets the lexicon's minimum score. Empty input yields empty output. Does not shuffle.
    """
    get_matcher = cache_per_worker(docs.sparkSession, partial(LexiconMatcher, lexicon))

    @arrow_udf("score double, n_hits long")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_matcher().score(text.as_py()) for text in texts], _SCORE_TYPE
        )

    df = (
        nest_row(docs)
        .withColumn("verdict", score_udf(to_valid_text("row.text")))
        .select("row", "verdict.*")
    )
    return unnest_row(
        df.withColumn("predicted", (col("score") >= 0.5).cast("int")),
        "score",
        "predicted",
        "n_hits",
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_docs: int = 40_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend a lexicon with words and stems that indicate toxicity, then fit all its weights to the labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Trains on at most ``max_docs`` labelled documents, sampled by
    hash, and adds at most ``max_terms`` terms. Null ids and labels are ignored. Identical texts are deduplicated and
    treated as toxic if any copy is labelled toxic. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_docs)
    examples = docs.select("doc_id", to_valid_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with staging(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(
            examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        if examples.select("toxic").distinct().count() < 2:
            return base_lexicon
        terms = _select_discriminative_terms(
            materialize(_count_document_frequencies(examples)), max_terms
        )
        new_terms = (
            term
            for term in terms
            if not any(_terms_overlap(term, other) for other in base_lexicon.weights)
        )
        lexicon = replace(
            base_lexicon,
            weights={
                **base_lexicon.weights,
                **dict.fromkeys(new_terms, _NEW_TERM_WEIGHT),
            },
        )
        return _fit_weights(
            lexicon,
            _match_terms(examples, lexicon).orderBy("place").limit(max_docs).toArrow(),
        )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each normalized word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = WordNormalizer()
        for batch in batches:
            for toxic in (False, True):
                counts = Counter()
                for text in batch["text"].filter(pc.equal(batch["toxic"], toxic)):
                    counts.update(set(normalize(text.as_py())))
                words = pa.array(counts.keys(), pa.string())
                frequencies = pa.array(counts.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": pa.repeat(toxic, len(words)),
                        "n": frequencies,
                    }
                )

    df = examples.mapInArrow(count_words, "word string, toxic boolean, n long").filter(
        length("word") <= _MAX_TERM_LENGTH
    )
    toxic_count = F.sum(col("n") * col("toxic").cast("int"))
    return df.groupBy("word").agg(
        toxic_count.alias("toxic"), (F.sum("n") - toxic_count).alias("clean")
    )


def _select_discriminative_terms(counts: DataFrame, max_terms: int) -> list[str]:
    """Select words and stems that are significantly overrepresented in toxic examples.

    Terms are ranked by log-likelihood ratio (LLR). Among overlapping terms, only the highest-ranked is kept.
    """
    total_toxic, total_clean, vocab_size = counts.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not total_toxic or not total_clean:
        return []
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = counts.select(
        explode(array(word, *stems)).alias("term"), toxic, clean
    ).dropna()
    terms = terms.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * log(toxic / pooled_rate / total_toxic) + clean * log(
        (clean + 1e-9) / pooled_rate / total_clean
    )
    enriched = terms.filter(toxic / total_toxic > _MIN_ENRICHMENT * clean / total_clean)
    ranked = enriched.filter(llr > math.log(vocab_size)).orderBy(
        llr.desc(), desc(length("term")), "term"
    )
    selected_terms = []
    for (term,) in ranked.limit(max_terms).select("term").collect():
        if not any(_terms_overlap(term, other) for other in selected_terms):
            selected_terms.append(term)
    return selected_terms


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether any word can match both terms."""
    shorter, longer = sorted(
        (left, right), key=lambda term: (len(term.rstrip("*")), not term.endswith("*"))
    )
    return (
        longer.startswith(shorter[:-1]) if shorter.endswith("*") else shorter == longer
    )


def _match_terms(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    get_matcher = cache_per_worker(
        examples.sparkSession, partial(LexiconMatcher, lexicon)
    )

    @arrow_udf("terms array<int>, counts array<int>, words long")
    def match_terms_udf(texts: pa.Array) -> pa.Array:
        matches = (get_matcher().hits(text.as_py()) for text in texts)
        return pa.array(
            [
                (list(hits), list(hits.values()), word_count)
                for hits, word_count in matches
            ],
            _HITS_TYPE,
        )

    with_hits = examples.select(
        xxhash64("text").alias("place"), "toxic", match_terms_udf("text").alias("hits")
    )
    return with_hits.select("place", "toxic", "hits.*")


def _fit_weights(lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit maximum a posteriori weights to the labels, with a prior centred on the current weights.

    Uses Rprop: each log-weight moves against the sign of its gradient, with a step that grows until the sign flips.
    """
    labels = examples["toxic"].to_numpy()
    docs = pc.list_parent_indices(examples["terms"]).to_numpy()
    terms = pc.list_flatten(examples["terms"]).to_numpy()
    term_freqs = pc.list_flatten(examples["counts"]).to_numpy() / (
        examples["words"].to_numpy()[docs] + LENGTH_PADDING
    )
    prior = np.log([*lexicon.weights.values(), lexicon.background])
    log_weights = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    signs = np.zeros(len(prior))
    for _ in range(_FITTING_STEPS):
        weights = np.exp(log_weights)
        density = weights[-1] + np.bincount(
            docs, weights[terms] * term_freqs, len(labels)
        )
        density_grads = (1 / (1 + density**-STEEPNESS) - labels) * STEEPNESS / density
        gradients = np.append(
            np.bincount(terms, density_grads[docs] * term_freqs, len(prior) - 1),
            density_grads.sum(),
        )
        prev_signs = signs
        signs = np.sign(gradients * weights + (log_weights - prior) / _PRIOR_WIDTH**2)
        step_sizes = np.minimum(
            step_sizes * np.where(signs == prev_signs, 1.2, 0.5), 0.5
        )
        log_weights -= step_sizes * signs
    *weights, background = np.exp(log_weights).tolist()
    return replace(
        lexicon, weights=dict(zip(lexicon.weights, weights)), background=background
    )
