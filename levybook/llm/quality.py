"""A fastText-style document quality classifier based on averaged subword embeddings.

Each word and each of its character n-grams is hashed to a learned embedding. A document is represented by the
mean of its embeddings, which a softmax layer maps to class probabilities. See Joulin, Grave, Bojanowski and
Mikolov, "Bag of tricks for efficient text classification" (2017). All features come from the text alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.llm.arrays import GOLDEN_RATIO_64, slices_by_size

_BUCKET_BITS = 18
_NGRAM_LENGTHS = (3, 4, 5)
_CHARS_PER_BATCH = 1 << 17
_BYTES_PER_BATCH = 1 << 20
# Consists only of whitespace, so that it shares no features with real words.
_REPEATED_WORD_TOKEN = b"\n\v\f\r"
# The softmax layer is updated on every step, so it uses this fraction of the embedding learning rate.
_OUTPUT_LEARNING_RATE = 0.01
_MIN_TRAINING_STEPS = 5000


@dataclass(frozen=True)
class QualityModel:
    """The learned embeddings, one per hash bucket, and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 16 * 1024 * 1024,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Training uses a pseudorandom sample of untruncated texts, limited to ``sample_rows`` rows and
    ``sample_bytes`` in total. Null IDs, other labels and IDs with conflicting labels are excluded. Rows are
    deduplicated, and null text is treated as empty. With no training examples, the model always scores 0.5.
    """
    mean_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts_df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts_df = texts_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    labelled_df = (
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .distinct()
        .join(mean_labels_df, "doc_id")
    )
    candidates_df = (
        labelled_df.filter(F.col("label").isin(0, 1)).orderBy("draw").limit(sample_rows)
    )

    label_by_hash, remaining_bytes = {}, sample_bytes
    for row_hash, size, label in candidates_df.agg(
        F.sort_array(F.collect_list(F.struct("draw", "size", "label")))
    ).first()[0]:
        if size <= remaining_bytes:
            label_by_hash[row_hash], remaining_bytes = (
                int(label),
                remaining_bytes - size,
            )
    sampled_hashes_df = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_hash), pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(sampled_hashes_df), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return fit(
        sample["text"].combine_chunks(),
        [label_by_hash[row_hash] for row_hash in sample["draw"].to_pylist()],
        seed=seed,
    )


def fit(
    texts: pa.Array,
    labels: list[int],
    dimension: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Minimize cross-entropy with SGD, using one document per step and linear learning rate decay.

    Small samples are trained for more than ``epochs`` epochs, to reach about ``_MIN_TRAINING_STEPS`` steps.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimension), np.float32)
    output = rng.normal(0, dimension**-0.5, (2, dimension)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [_bag_of_features(texts.slice(row, 1)) for row in range(len(texts))]
    effective_epochs = max(epochs, _MIN_TRAINING_STEPS // max(len(feature_bags), 1))
    training_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(effective_epochs)]
    )
    for step, row in enumerate(training_order):
        buckets, weights = feature_bags[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        error *= learning_rate * (1 - step / len(training_order))
        # An update moves the mean less when it averages more vectors; divide by the sum of squared weights to compensate.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), error @ output
        )
        output -= _OUTPUT_LEARNING_RATE * np.outer(error, hidden)
        bias -= _OUTPUT_LEARNING_RATE * error
    return QualityModel(embeddings, output, bias)


def with_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1.

    Texts of any length are scored in full, and identical texts get identical scores. Text that is null or has
    no words is scored from the bias alone. All rows and other columns are preserved.
    """
    return documents.withColumn("score", _make_scorer(documents, model)("text"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose :func:`with_score` score is at least ``threshold``, without modifying them."""
    return documents.filter(_make_scorer(documents, model)("text") >= threshold)


def _make_scorer(documents: DataFrame, model: QualityModel) -> Callable[[str], Column]:
    # The logits are linear in the mean embedding, so broadcast only one margin per bucket: 1 MB for any corpus.
    broadcast_margins = documents.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[1] - model.output[0])
    )
    bias = float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        means = [
            _mean_margins(texts[batch_slice], broadcast_margins.value)
            for batch_slice in slices_by_size(texts, _BYTES_PER_BATCH)
        ]
        return pa.array(np.exp(-np.logaddexp(0, -bias - np.concatenate([[], *means]))))

    return score_batch


def _mean_margins(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    """Return the mean margin over each text's features, extracting features only once per distinct word."""
    row_ids, token_ids, vocabulary = _tokenize(texts)
    sums = np.zeros(len(vocabulary))
    counts = np.zeros(len(vocabulary))
    for vocab_ids, buckets in _extract_features(vocabulary):
        np.add.at(sums, vocab_ids, margins[buckets].astype(float))
        np.add.at(counts, vocab_ids, 1.0)
    return np.bincount(row_ids, sums[token_ids], len(texts)) / np.maximum(
        np.bincount(row_ids, counts[token_ids], len(texts)), 1
    )


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of one text's features and the relative frequency of each."""
    _, token_ids, vocabulary = _tokenize(text)
    vocab_ids, buckets = map(
        np.concatenate, zip(*_extract_features(vocabulary), strict=True)
    )
    unique_buckets, inverse = np.unique(buckets, return_inverse=True)
    counts = np.bincount(
        inverse, np.bincount(token_ids, minlength=len(vocabulary))[vocab_ids]
    )
    return unique_buckets[counts > 0].astype(np.int32), (
        counts[counts > 0] / counts.sum()
    ).astype(np.float32)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split texts on whitespace and return each token's row index and vocabulary index, plus the vocabulary.

    Mean pooling cannot detect repetition, so each bigram of identical words adds a ``_REPEATED_WORD_TOKEN``.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
    vocabulary = (
        encoded.dictionary.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    row_ids = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    token_ids = encoded.indices.to_numpy()
    repeat_row_ids = row_ids[1:][
        (row_ids[1:] == row_ids[:-1]) & (token_ids[1:] == token_ids[:-1])
    ]
    return (
        np.r_[row_ids, repeat_row_ids],
        np.r_[token_ids, np.full(len(repeat_row_ids), len(vocabulary))],
        [*vocabulary, _REPEATED_WORD_TOKEN],
    )


def _extract_features(
    vocabulary: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, hash buckets) for whole-word features, then for character n-grams."""
    yield np.arange(len(vocabulary)), _hash_to_buckets(
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    )
    # Mark word boundaries with a leading tab and a trailing space, so that prefixes and suffixes get distinct n-grams.
    delimited_words = (b"\t" + b" \t".join(vocabulary) + b" ").decode(errors="replace")
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32)
    vocab_ids = np.cumsum(code_points == ord("\t"), dtype=np.int32) - 1
    for ngram_length in _NGRAM_LENGTHS:
        for start in range(0, len(code_points) - ngram_length + 1, _CHARS_PER_BATCH):
            stop = min(start + _CHARS_PER_BATCH, len(code_points) - ngram_length + 1)
            hashes = np.full(stop - start, ngram_length, np.uint64)
            for offset in range(ngram_length):
                hashes *= GOLDEN_RATIO_64
                hashes += code_points[start + offset : stop + offset]
            within_word = (
                vocab_ids[start:stop]
                == vocab_ids[start + ngram_length - 1 : stop + ngram_length - 1]
            )
            yield vocab_ids[start:stop][within_word], _hash_to_buckets(
                hashes[within_word]
            )


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> (64 - _BUCKET_BITS)).view(np.int64)
