"""A text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). It is sequential,
so the examples are partitioned into shards that each train one epoch from the same state, and the states are then
averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.arrays import offsets_to_row_indices, run_start_mask
from roadledger.llm.frames import bounded_sample
from roadledger.llm.tasks import make_arrow_udf, iter_chunk_slices, map_batches
from roadledger.llm.words import Words, build_byte_class_table, mix, ngram_hashes
from roadledger.sources.scratch import scratch_scope, stage, stage_with_metrics
from roadledger.sources.tables import create_small_df

# Words are runs of letters and digits. Punctuation runs count as words too, since they are common in low-quality text.
_ALPHANUMERIC_CLASS = 1
_TOKEN_BYTE_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x00-\x20]")
_SHAPE_HASHES = mix(
    np.frombuffer(build_byte_class_table(rb"[A-Z]", rb"[0-9]"), np.uint8).astype(
        np.uint64
    )
    + np.uint64(1)
)
_REPEAT_HASH = np.uint64(0xD1770D1770D17701)
_BIAS_SLOT = 0
_NUM_SLOT_RANGES = 64


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps a text's n-grams of up to ``longest`` words into ``2 ** bits`` slots.

    A slot's value is the square root of its relative n-gram frequency, so the n-gram vector has unit L2 norm. A word
    that repeats the previous word is replaced by a repeat marker, so repetition is learned regardless of the word.
    The longest n-grams are also counted as word shapes, with each word reduced to the class of its first character,
    which generalises to unseen words.
    """

    bits: int = 18
    longest: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix (row offsets, slots, values) with one row per text. Every row starts with the bias."""
        words = Words.of(texts, _TOKEN_BYTE_CLASSES)
        hashes = words.hashes()
        row_indices = offsets_to_row_indices(words.bounds)
        alnum_indices = np.flatnonzero(words.kinds == _ALPHANUMERIC_CLASS)
        repeat_indices = alnum_indices[
            ~(
                run_start_mask(hashes[alnum_indices])
                | run_start_mask(row_indices[alnum_indices])
            )
        ]
        shape_hashes = hashes.copy()
        shape_hashes[alnum_indices] = _SHAPE_HASHES[
            words.data[words.edges[words.runs[alnum_indices]]]
        ]
        hashes[repeat_indices] = shape_hashes[repeat_indices] = _REPEAT_HASH

        flat_indices = [np.arange(len(texts)) << self.bits | _BIAS_SLOT]
        remaining_words = words.bounds[row_indices + 1] - np.arange(len(row_indices))
        for tokens, width in [
            *((hashes, width) for width in range(1, self.longest + 1)),
            (shape_hashes, self.longest),
        ]:
            slots = (ngram_hashes(tokens, width) >> np.uint64(64 - self.bits)).astype(
                np.int64
            )
            flat_indices.append(
                (row_indices << self.bits | np.maximum(slots, _BIAS_SLOT + 1))[
                    remaining_words >= width
                ]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        counts = np.diff(run_starts, append=len(flat_indices))
        flat_indices = flat_indices[run_starts]
        offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << self.bits)
        totals = np.maximum(np.add.reduceat(counts, offsets[:-1]) - 1, 1)
        values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)))
        values[offsets[:-1]] = 1.0
        return offsets, flat_indices & (1 << self.bits) - 1, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 regularisation.

    The state has two rows with one column per slot: z, the adjusted gradient sum, and n, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state[0][slots], state[1][slots]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient * gradient
        state[0][slots] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][slots] = updated_n


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        row = (self.features.bits, self.features.longest, self.weights)
        create_small_df(
            spark, [row], "bits int, longest int, weights array<double>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        bits, max_ngram_size, weights = spark.read.parquet(path).first()
        return cls(HashedNgrams(bits, max_ngram_size), np.array(weights))

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, computed from a sparse dot product over the whole text.

        Scoring depends only on the text and needs no shuffle. A null or empty text is scored by the bias alone.
        """
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            offsets, slots, values = features.of(texts)
            return pa.array(
                _sigmoid(
                    np.add.reduceat(
                        broadcast_weights.value[slots] * values, offsets[:-1]
                    )
                )
            )

        return docs.withColumn(
            "score",
            make_arrow_udf(docs.sparkSession, predict_proba, "double")(text_col),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    epochs: int = 4,
    shard_examples: int = 4096,
    features: HashedNgrams = HashedNgrams(),
    optimiser: Ftrl = Ftrl(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a model on the texts in ``docs`` whose id has a label of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are used, sampled by id hash from those with a matching document. The model is
    independent of input order and partitioning. Other labels and null ids are ignored. Examples are deduplicated by
    id and label, keeping the text that sorts first. With no examples, every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    valid_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(id_col, F.col(label_col).cast("int"))
        .toDF("id", "label")
    )
    state = np.zeros((2, 1 << features.bits))
    with scratch_scope(docs.sparkSession):
        matched_labels = stage_with_metrics(
            valid_labels.distinct().join(
                texts.select("id").distinct(), "id", "left_semi"
            )
        )
        examples = stage(
            texts.join(
                F.broadcast(bounded_sample(matched_labels, "id", max_examples)), "id"
            )
        )
        num_shards = math.ceil(min(matched_labels.rows, max_examples) / shard_examples)
        for epoch in range(epochs if num_shards else 0):
            shuffle_key = F.xxhash64("id", F.lit(epoch))
            sharded = examples.repartitionById(
                num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
            )
            state = _run_averaged_epoch(
                sharded.sortWithinPartitions(shuffle_key, "label", "text"),
                state,
                features,
                optimiser,
            )
    return QualityModel(features, optimiser.weights(*state))


def _run_averaged_epoch(
    sharded: DataFrame, state: np.ndarray, features: HashedNgrams, optimiser: Ftrl
) -> np.ndarray:
    """Train each partition from ``state``, then average the results per slot range, weighted by example count."""
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        seen = set()
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            offsets, slots, values = features.of(chunk["text"])
            examples = zip(chunk["id"].to_pylist(), chunk["label"].to_pylist())
            for (start, stop), (doc_id, label) in zip(
                itertools.pairwise(offsets), examples
            ):
                if (doc_id, label) not in seen:
                    seen.add((doc_id, label))
                    optimiser.learn(
                        local_state, slots[start:stop], values[start:stop], label
                    )
        for range_index, values in enumerate(
            np.array_split(local_state.astype(np.float32).ravel(), _NUM_SLOT_RANGES)
            if seen
            else ()
        ):
            yield pa.record_batch(
                {
                    "stretch": [range_index],
                    "examples": [len(seen)],
                    "values": [values.tobytes()],
                }
            )

    def average_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            values = [
                np.frombuffer(shard_state["values"], np.float32)
                for shard_state in row["ends"]
            ]
            mean = np.average(
                values,
                axis=0,
                weights=[shard_state["examples"] for shard_state in row["ends"]],
            )
            yield pa.record_batch(
                {
                    "stretch": [row["stretch"]],
                    "values": [mean.astype(np.float32).tobytes()],
                }
            )

    shard_states = map_batches(
        sharded, train_partition, "stretch long, examples long, values binary"
    ).groupBy("stretch")
    shard_states = shard_states.agg(
        F.sort_array(F.collect_list(F.struct("values", "examples"))).alias("ends")
    )
    means = sorted(
        map_batches(
            shard_states, average_states, "stretch long, values binary"
        ).collect()
    )
    broadcast_state.destroy()
    return (
        np.frombuffer(b"".join(values for _, values in means), np.float32)
        .astype(np.float64)
        .reshape(state.shape)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
