"""Score full texts with a recurrent language model trained on the entire corpus.

The network has a fixed number of symbols. The most frequent words each get their own; any other word maps to its
shape (its first two characters and its last), with a probability within that shape proportional to its add-one
smoothed count. The model therefore covers the full corpus vocabulary, while word counts stay in a distributed table.

Training uses local SGD: in each stage, every task trains a replica of the network on its partition, and Spark
averages the replicas' weights. Each text is used in exactly one stage.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.llm import gru
from skyledger.llm.words import Words
from skyledger.llm.workers import to_list_array, prepare_workers
from skyledger.runtime import create_literal_df, materialize

# (Cumulative fraction of texts, learning rate) for each training stage. Early stages are short so that the replicas
# converge on a shared hidden representation before training independently for longer.
STAGES = ((1 / 16, 0.03), (1 / 4, 0.015), (1.0, 0.006))
WEIGHT_AVERAGING_CHUNK_SIZE = 512

# A word's count is broadcast if the word exceeds this relative frequency and has at most this many bytes. This
# caps the broadcast at 48 MB and keeps hot keys out of the join that looks up the remaining counts.
COMMON_WORD_MIN_FREQUENCY = 2**-20
COMMON_WORD_MAX_BYTES = 32

# Words and shapes never contain a newline, so these special symbols cannot collide with them.
END, OTHER = "\nend", "\nother"
WORD_SHAPE_SQL = "concat(left(word, 2), ' ', right(word, 1))"
UNUSED_MASS = 1e-6


@dataclass(frozen=True)
class SymbolVocabulary:
    """The network's symbol ``names`` and their ``masses`` (the summed add-one counts of each symbol's words)."""

    names: pa.Array
    masses: np.ndarray

    def spell(self, words: Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, appending the end symbol to each. Return the concatenated IDs and each text's length."""
        affixes = pc.utf8_slice_codeunits(
            words.distinct, 0, 2
        ), pc.utf8_slice_codeunits(words.distinct, -1)
        shape_ids = pc.index_in(pc.binary_join_element_wise(*affixes, " "), self.names)
        word_to_symbol = pc.coalesce(
            pc.index_in(words.distinct, self.names), shape_ids, self.names.index(OTHER)
        )
        symbols = np.full(
            len(words.place) + n_texts, self.names.index(END).as_py(), np.int32
        )
        symbols[np.arange(len(words.place)) + words.owner] = word_to_symbol.to_numpy()[
            words.place
        ]
        return symbols, np.bincount(words.owner, minlength=n_texts) + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its materialized word ``counts`` (``word``, ``count``) and corpus totals.

    ``texts`` is the number of training texts. Token totals include end tokens.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    alphabet: SymbolVocabulary
    weights: gru.Weights


def tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()))))


def train(
    df: DataFrame,
    text_col: str = "text",
    hidden_size: int = 16,
    classes: int = 40,
    stages: Sequence[tuple[float, float]] = STAGES,
) -> LanguageModel:
    """Count words and train on every text, using ``hidden_size`` hidden units and ``classes`` squared symbols.

    Null texts are treated as empty, and duplicates are kept. Counts are exact; weights vary slightly with
    partitioning. Empty input produces a model that has no known tokens but can still score texts.
    """
    prepare_workers(df.sparkSession)
    texts = df.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    totals = Observation()
    counts = texts.mapInArrow(_count_words, "word string, count long")
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts = materialize(
        counts.observe(
            totals, F.count("*").alias("distinct"), F.sum("count").alias("all")
        )
    )
    n_texts = texts.count()

    vocab = _build_vocabulary(counts, n_texts, classes * classes)
    weights = gru.init_weights(vocab.masses.reshape(classes, classes), hidden_size)
    lower = 0.0
    split_key = F.pmod(F.xxhash64("text"), F.lit(2**20)) / 2**20
    for upper, learning_rate in stages:
        weights = _train_stage(
            texts.filter((split_key >= lower) & (split_key < upper)),
            vocab,
            weights,
            learning_rate,
        )
        lower = upper
    n_tokens = (totals.get["all"] or 0) + n_texts
    n_distinct = totals.get["distinct"] + min(n_texts, 1)
    return LanguageModel(counts, n_texts, n_tokens, n_distinct, vocab, weights)


def score(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_tokens`` counts the words plus one end token, and ``n_known`` those seen in training. ``score`` is the log10
    probability of the full text under the model, and ``base_score`` under an add-one unigram model with the same
    counts. A null or empty text has only the end token. Every row is scored independently, including duplicates.
    """
    prepare_workers(df.sparkSession)
    is_common = (F.col("count") > max(1, model.tokens * COMMON_WORD_MIN_FREQUENCY)) & (
        F.octet_length("word") <= COMMON_WORD_MAX_BYTES
    )
    common_counts = model.counts.filter(is_common).toArrow().combine_chunks()
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.alphabet, model.weights, common_counts)
    )

    @F.arrow_udf(
        "n_tokens long, log_network double, log_counts double, rare array<string>"
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, *broadcast_model.value)

    passthrough = F.struct(
        *(df[f"`{name}`"] for name in df.drop(text_col).columns),
        F.lit(0).alias(text_col),
    )
    partial_scores = df.select(
        passthrough.alias("row"), score_batch(text_col).alias("reading")
    ).select("row", "reading.*")
    partial_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id())
    )
    rare_counts = partial_scores.select("number", F.explode("rare").alias("word")).join(
        model.counts.hint("merge"), "word"
    )
    aggregates = F.count("*").alias("rare_known"), F.sum(
        F.log10(F.col("count") + 1)
    ).alias("rare_logs")
    joined = partial_scores.join(
        materialize(rare_counts.groupBy("number").agg(*aggregates)), "number", "left"
    )

    log_counts = F.expr("log_counts + ifnull(rare_logs, 0)") + math.log10(
        model.texts + 1
    )
    output_columns = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.expr("n_tokens - 1 - size(rare) + ifnull(rare_known, 0)")
        + min(model.texts, 1),
        "base_score": log_counts
        - F.col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1),
        "score": log_counts + F.col("log_network"),
    }
    scored_row = F.col("row")
    for name, value in output_columns.items():
        scored_row = scored_row.withField(name, value)
    return joined.select(scored_row.alias("row")).select("row.*").drop(text_col)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = tokenize(batch["text"])
        yield pa.record_batch(
            [words.distinct, np.bincount(words.place)], ["word", "count"]
        )


def _build_vocabulary(counts: DataFrame, n_texts: int, size: int) -> SymbolVocabulary:
    """Assign up to half of the symbols to words and the rest to word shapes, by descending smoothed count."""

    def collect_top_k(masses_df: DataFrame, k: int) -> dict[str, int]:
        return dict(
            masses_df.toDF("name", "mass")
            .orderBy(F.desc("mass"), "name")
            .limit(k)
            .collect()
        )

    smoothed = counts.select("word", (F.col("count") + 1).alias("mass"))
    top_words = collect_top_k(
        smoothed.filter(F.octet_length("word") <= COMMON_WORD_MAX_BYTES), size // 2 - 1
    )
    top_words_df = F.broadcast(
        create_literal_df(
            counts.sparkSession, top_words.items(), "word string, listed_mass long"
        )
    )
    shape_masses = materialize(
        smoothed.join(top_words_df, "word", "left_anti")
        .groupBy(F.expr(WORD_SHAPE_SQL).alias("shape"))
        .sum()
    )
    shapes = collect_top_k(shape_masses, size - 2 - len(top_words))
    shapes[OTHER] = (shape_masses.groupBy().sum().first()[0] or 0) - sum(
        shapes.values()
    )
    # Add one to each shape to reserve probability mass for an out-of-vocabulary word.
    masses = {
        END: n_texts + 1,
        **top_words,
        **{shape: mass + 1 for shape, mass in shapes.items()},
    }
    names = sorted(masses, key=lambda name: (-masses[name], name))
    return SymbolVocabulary(
        pa.array(names),
        np.array(
            [masses[name] for name in names] + [UNUSED_MASS] * (size - len(names))
        ),
    )


def _train_stage(
    texts: DataFrame,
    vocab: SymbolVocabulary,
    weights: gru.Weights,
    learning_rate: float,
) -> gru.Weights:
    """Train one replica per partition, starting from ``weights``, and return their average weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(weights, learning_rate)
        n_tokens = 0
        for batch in batches:
            symbols, _ = vocab.spell(tokenize(batch["text"]), batch.num_rows)
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            values = np.concatenate(list(trainer.weights.values()), axis=None)
            chunks = to_list_array(
                values,
                np.diff(
                    [*range(0, len(values), WEIGHT_AVERAGING_CHUNK_SIZE), len(values)]
                ),
            )
            yield pa.record_batch(
                {
                    "part": np.arange(len(chunks)),
                    "values": chunks,
                    "tokens": [n_tokens] * len(chunks),
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "part long, values array<float>, tokens long"
    )
    means = sorted(
        replicas.groupBy("part")
        .agg(Summarizer.mean(array_to_vector("values"), F.col("tokens")))
        .collect()
    )
    if not means:
        return weights
    values = np.concatenate([mean.toArray() for _, mean in means]).astype(np.float32)
    parts = np.split(values, np.cumsum([old.size for old in weights.values()]))
    return {
        name: part.reshape(old.shape)
        for (name, old), part in zip(weights.items(), parts)
    }


def _score_texts(
    texts: pa.Array,
    vocab: SymbolVocabulary,
    weights: gru.Weights,
    common_counts: pa.Table,
) -> pa.StructArray:
    """Compute each text's partial score and list the ``rare`` words whose counts still need to be looked up.

    A token's probability is ``P(symbol) * (count + 1) / symbol mass``. ``log_network`` sums the log10 of
    ``P(symbol) / symbol mass`` over all tokens, and ``log_counts`` the log10 of ``count + 1`` over common words.
    """
    words = tokenize(texts)
    symbols, lengths = vocab.spell(words, len(texts))
    log_masses = np.add.reduceat(
        np.log10(vocab.masses)[symbols], np.cumsum(lengths) - lengths
    )
    log_network = (
        gru.log_likelihoods(weights, symbols, lengths) / math.log(10) - log_masses
    )

    counts = (
        common_counts["count"]
        .take(pc.index_in(words.distinct, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    log_counts = np.bincount(
        words.owner, np.log10(counts + 1)[words.place], len(texts)
    ).astype(np.float64)
    is_rare = (counts == 0)[words.place]
    rare_words = to_list_array(
        words.distinct.take(words.place[is_rare]),
        np.bincount(words.owner[is_rare], minlength=len(texts)),
    )
    columns = {
        "n_tokens": lengths,
        "log_network": log_network,
        "log_counts": log_counts,
        "rare": rare_words,
    }
    return pa.record_batch(columns).to_struct_array()
