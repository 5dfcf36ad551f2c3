"""Language identification using unigram models of subword pieces, marginalised over all segmentations.

All languages share one public vocabulary, and each has its own probability for every piece. A text's likelihood in
a language is summed over all possible segmentations, so each language can favour a different one.
The probabilities are fitted by expectation maximisation (EM); the vocabulary is fixed.

An additional uniform background model represents all languages not seen in training. It is never returned as a
prediction, but a text that is most likely under it gets a score near 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.piece_lattice import Lattice, PieceTrie
from skyledger.llm.vocabularies import read_ranks
from skyledger.llm.words import Words
from skyledger.llm.workers import slice_by_bytes, prepare_workers, release_memory
from skyledger.runtime import create_literal_df, materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model: 400 kB per language with a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 256
# The fraction of each language's probability mass that is spread uniformly, so an unseen piece favours no language.
SMOOTHING = 0.01
# Prior odds of an unknown language against any one trained language. Kept low so that one or two rare words
# cannot cause a text to be rejected.
UNTRAINED_PRIOR_ODDS = 1e-6
LATTICE_CELLS = 2**20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``probabilities`` has one row per piece and one column for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    trie: PieceTrie
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability, assuming equal language priors."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        words = extract_normalized_words(texts)
        if self.languages and len(words.place):
            piece_probs = np.insert(
                self.probabilities,
                len(self.languages),
                1 / len(self.probabilities),
                axis=1,
            )
            chunks = slice_by_bytes(
                words.distinct, LATTICE_CELLS // piece_probs.shape[1]
            )
            lattices = (Lattice(self.trie, words.distinct[chunk]) for chunk in chunks)
            word_log_probs = np.concatenate(
                [lattice.log_likelihoods(piece_probs) for lattice in lattices]
            )
            nonempty_indices = np.flatnonzero(np.bincount(words.owner))
            text_log_probs = np.array(
                [
                    np.bincount(words.owner, column[words.place])[nonempty_indices]
                    for column in word_log_probs.T
                ]
            )
            text_log_probs[-1] += np.log(UNTRAINED_PRIOR_ODDS)
            odds = np.exp(text_log_probs - text_log_probs.max(axis=0))
            labels[nonempty_indices] = np.array(self.languages, object)[
                text_log_probs[:-1].argmax(axis=0)
            ]
            scores[nonempty_indices] = odds[:-1].max(axis=0) / odds.sum(axis=0)
        return labels, scores


def fit(
    labelled_df: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit per-language probabilities for the pieces in a ``.tiktoken`` file.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many, using a hash of the
    text. Texts are deduplicated within each language. Rows with a null label or no letters are ignored.
    """
    spark = labelled_df.sparkSession
    prepare_workers(spark)
    examples = labelled_df.select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    )
    examples = examples.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    label_counts = sorted(
        examples.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")

    fractions = [
        (label, index, texts_per_language / count)
        for index, (label, count) in enumerate(label_counts)
    ]
    fractions = F.broadcast(
        create_literal_df(spark, fractions, "label string, language int, share double")
    )
    sampled = examples.join(fractions, "label").filter(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < F.col("share") * 2**40
    )
    partial_counts = (
        sampled.select("language", "text")
        .distinct()
        .mapInArrow(_count_words, "language int, word string, n long")
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )

    trie = PieceTrie(list(read_ranks(ranks_path)))
    uniform = np.full((len(trie.scales), len(label_counts)), 1 / len(trie.scales))
    model = LanguageIdentifier(tuple(label for label, _ in label_counts), trie, uniform)
    for _ in range(iterations):
        counts = _compute_expected_counts(word_counts, model)
        estimates = counts / np.maximum(counts.sum(axis=0), 1)
        model = replace(
            model, probabilities=(1 - SMOOTHING) * estimates + SMOOTHING * uniform
        )
    return model


def identify_language(
    df: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, scoring each full text independently without a shuffle.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to
    the first language in sort order. A text unlike any trained language, such as one in another script, gets the
    closest language with a score near 0.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = broadcast_model.value.predict(texts)
        release_memory()
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and score every text twice.
    predictions = df.withColumn("lang_pred", predict.asNondeterministic()(text_col))
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    df: DataFrame,
    model: LanguageIdentifier,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows for which :func:`identify_language` predicts a language with a score of at least ``min_score``.

    Columns are unchanged. If the model has no languages, only rows with no letters are dropped.
    """
    if not model.languages:
        return df.filter(F.col(text_col).rlike(r"\p{L}"))
    predictions = identify_language(
        df.select(F.col(text_col).alias("text"), F.struct("*").alias("row")), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def extract_normalized_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, reduced to lowercase runs of letters, each prefixed with one space."""
    words = Words.between_spaces(texts)
    runs = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " "),
        " ",
    )
    normalized = pc.if_else(
        pc.match_substring_regex(runs, r"\pL"),
        pc.utf8_replace_slice(runs, 0, 0, " "),
        None,
    )
    encoded = normalized.dictionary_encode()
    word_ids = encoded.indices.fill_null(-1).to_numpy()[words.place]
    return Words(
        encoded.dictionary, word_ids[word_ids >= 0], words.owner[word_ids >= 0]
    )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        words = extract_normalized_words(batch["text"])
        columns = [
            pa.repeat(language, len(words.distinct)),
            words.distinct,
            np.bincount(words.place),
        ]
        release_memory()
        yield pa.record_batch(columns, ["language", "word", "n"])


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    """Compute expected piece counts (the E-step). The data collected to the driver is bounded by the model size."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = broadcast_model.value.trie
        probabilities = broadcast_model.value.probabilities
        counts = np.zeros_like(probabilities)
        for language, batch in _group_by_language(batches):
            lang_id = language.as_py()
            for chunk in slice_by_bytes(batch["word"], LATTICE_CELLS // 4):
                lattice = Lattice(trie, batch["word"][chunk])
                counts[:, lang_id] += lattice.expected_counts(
                    probabilities[:, lang_id], batch["n"][chunk].to_numpy()
                )
        release_memory()
        yield pa.record_batch(
            [*np.nonzero(counts), counts[counts != 0]], ["piece", "language", "n"]
        )

    partial_counts = word_counts.mapInArrow(
        count_pieces, "piece long, language long, n double"
    )
    totals = (
        partial_counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts
