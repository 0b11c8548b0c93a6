"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains all but k of
them must contain one of any k + 1, so only the k + 1 rarest in the corpus (the prefix) are used as join keys (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each match gives a candidate position for the
window. If the window fits within the document at that position, it is verified by exact word comparison.

The corpus is never shuffled. It is scanned once to count shingles and once to join against a broadcast index.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.arrays import (
    lists,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from roadledger.llm.frames import document_key, lower_ascii, pack, unpack
from roadledger.llm.tasks import iter_chunk_slices, map_batches
from roadledger.llm.words import Words, build_byte_class_table, ngram_hashes
from roadledger.operators.joins import Lookup
from roadledger.sources.scratch import AppendableStagingTable, stage_with_metrics

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTES = build_byte_class_table(_WORD_CHARACTER.encode())
_SPANS_TYPE = "array<struct<start:long,stop:long>>"
_CANDIDATES_PER_BATCH = 1 << 15
_PREFILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 3,
    containment: float = 1.0,
    hit_percent: int = 5,
    windows_per_pass: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each document's overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split into
    sliding windows of ``window_words`` words; a shorter item is a single window. A window matches where at least
    ``containment`` of its shingles appear at the same offsets, so the default requires an exact match. The output
    columns are ``id_col`` and

    * ``text_hash``, which distinguishes different texts with the same id;
    * ``n_words``, the word count, and ``n_hit``, the number of words covered by a match;
    * ``spans``, the matched words as zero-based ranges with an exclusive ``stop``;
    * ``items``, the sorted ids of the matched items, as strings;
    * ``contaminated``, whether there are matches and they cover at least ``hit_percent`` percent of the words.

    About ``windows_per_pass`` windows are indexed and broadcast at a time; a larger benchmark takes more passes and
    gives the same result. Null texts have no words. Duplicate rows in either table count once. A null document id is
    treated like any other id. An item with a null id still matches words but is omitted from ``items``. An empty
    benchmark produces no matches.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"containment must be above 0 and at most 1, not {containment}"
        )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    windows = stage_with_metrics(_extract_benchmark_windows(benchmark, window_words))
    num_passes = max(math.ceil(windows.rows / windows_per_pass), 1)
    matches = AppendableStagingTable(docs.sparkSession)
    for pass_idx in range(num_passes):
        pass_windows = windows.table.where(
            F.pmod(F.xxhash64("item", "window"), F.lit(num_passes)) == pass_idx
        )
        distinct_windows = (
            pass_windows.groupBy("window")
            .agg(F.collect_set("item").alias("items"))
            .toArrow()
        )
        index = _PrefixIndex.of(distinct_windows, texts, shingle_words, containment)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        matches.add(_probe_index(texts, broadcast_index))
        broadcast_index.destroy()
    windows.discard()

    all_spans = F.flatten(F.collect_set("spans"))
    spans = (_merge_spans(all_spans) if num_passes > 1 else all_spans).alias("spans")
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
        "items"
    )
    merged = (
        matches.read()
        .groupBy(F.col("key.id").alias(id_col), "key.text_hash", "n_words")
        .agg(spans, items)
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    report = merged.withColumn("n_hit", n_hit)
    meets_threshold = 100 * F.col("n_hit") >= hit_percent * F.col("n_words")
    return report.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: float,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags with these options. Other rows are unchanged."""
    report = find_contamination(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    keys = report.where("contaminated").select(
        F.struct(F.col(id_col).alias("id"), "text_hash").alias("key")
    )
    return unpack(
        Lookup.of(keys).join_to(
            pack(docs, key=document_key(id_col, text_col)), ["key"], "left_anti"
        )
    )


def _extract_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"{_WORD_CHARACTER}+"), 0
    )
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), words.alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return items.where(F.size("words") > 0).select(
        "item", F.explode(F.array_distinct(windows)).alias("window")
    )


def _probe_index(texts: DataFrame, index: Broadcast) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        **index.value.hits(batch["text"][chunk]),
                    }
                )

    return map_batches(
        texts,
        probe,
        f"key {texts.dtypes[0][1]}, n_words long, spans {_SPANS_TYPE}, items array<string>",
    )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("stop", F.greatest(last["stop"], span["stop"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["stop"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_TYPE), merge_span)


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


@dataclass(frozen=True)
class _Tokens:
    """Sorted shingle hashes for the given widths. A bitmap prefilter (``sieve``) cheaply rejects most non-matches."""

    hashes: np.ndarray
    widths: list[int]
    sieve: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, widths: list[int]) -> "_Tokens":
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
        return cls(hashes, widths, prefilter)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start position in the flattened words, and token index of each token occurrence."""
        word_hashes = words.hashes()
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            shingles = ngram_hashes(word_hashes, width)
            positions = np.flatnonzero(
                self.sieve[(shingles >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)]
            )
            tokens = np.minimum(
                np.searchsorted(self.hashes, shingles[positions]), len(self.hashes) - 1
            )
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            is_token = (self.hashes[tokens] == shingles[positions]) & (
                positions + width <= words.bounds[rows + 1]
            )
            matches.append(np.stack([rows, positions, tokens])[:, is_token])
        return tuple(np.concatenate(matches, axis=1))

    def count_in(self, texts: DataFrame) -> np.ndarray:
        """Count the occurrences of each token across all texts."""
        broadcast_tokens = texts.sparkSession.sparkContext.broadcast(self)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_counts = np.zeros(len(broadcast_tokens.value.hashes), np.int64)
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    np.add.at(
                        local_counts,
                        broadcast_tokens.value.find(_split_words(batch["text"][chunk]))[
                            2
                        ],
                        1,
                    )
            yield pa.record_batch(
                {
                    "token": np.flatnonzero(local_counts),
                    "seen": local_counts[local_counts > 0],
                }
            )

        partial_counts = map_batches(
            texts.select("text"), count_tokens, "token long, seen long"
        )
        totals = (
            partial_counts.groupBy("token").agg(F.sum("seen").alias("seen")).toArrow()
        )
        broadcast_tokens.destroy()
        counts = np.zeros(len(self.hashes), np.int64)
        counts[totals["token"].to_numpy()] = totals["seen"].to_numpy()
        return counts


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index from prefix tokens to (window, offset) postings, plus the distinct windows and their items."""

    windows: Words
    items: pa.ListArray
    tokens: _Tokens
    posting_bounds: np.ndarray
    posting_windows: np.ndarray
    posting_offsets: np.ndarray
    shingle_words: int
    required: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, corpus: DataFrame, shingle_words: int, containment: float
    ) -> "_PrefixIndex":
        windows = _split_words(table["window"].combine_chunks())
        lengths = np.diff(windows.bounds)
        widths = np.minimum(lengths, shingle_words)
        sizes = lengths - widths + 1
        min_matches = np.maximum(np.ceil(np.round(containment * sizes, 9)), 1).astype(
            np.int64
        )

        starts = concat_ranges(windows.bounds[:-1], sizes)
        window_ids = np.repeat(np.arange(len(sizes)), sizes)
        word_hashes = windows.hashes()
        used_widths = np.unique(widths).tolist()
        shingles = np.empty(len(starts), np.uint64)
        for width in used_widths:
            has_width = widths[window_ids] == width
            shingles[has_width] = ngram_hashes(word_hashes, width)[starts[has_width]]

        distinct_hashes, token_ids = np.unique(shingles, return_inverse=True)
        frequency = _Tokens.of(distinct_hashes, used_widths).count_in(corpus)[token_ids]
        frequency_order = np.lexsort((token_ids, frequency, window_ids))
        prefix = frequency_order[
            positions_in_runs(window_ids) <= (sizes - min_matches)[window_ids]
        ]
        prefix = prefix[frequency[prefix] > 0]
        prefix = prefix[np.argsort(shingles[prefix], kind="stable")]
        run_starts = np.flatnonzero(run_start_mask(shingles[prefix]))
        tokens = _Tokens.of(shingles[prefix][run_starts], used_widths)
        postings = (
            np.append(run_starts, len(prefix)),
            window_ids[prefix],
            starts[prefix] - windows.bounds[window_ids[prefix]],
        )
        return cls(
            windows,
            table["items"].combine_chunks(),
            tokens,
            *postings,
            shingle_words,
            min_matches,
        )

    def hits(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's word count, the spans covered by matching windows, and the items of those windows."""
        words = _split_words(texts)
        coverage_deltas = np.zeros(words.bounds[-1] + 1, np.int64)
        matches: set[tuple[int, int]] = set()
        for rows, starts, windows in self._candidates(words):
            verified = self._contained(words, starts, windows)
            rows = rows[verified]
            starts = starts[verified]
            windows = windows[verified]
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + self._lengths(windows), -1)
            matches.update(zip(rows.tolist(), windows.tolist()))

        rows, windows = np.array(sorted(matches), np.int64).reshape(-1, 2).T
        items = self.items.take(windows)
        pairs = pa.table(
            {
                "row": rows[pc.list_parent_indices(items).to_numpy()],
                "item": items.flatten(),
            }
        )
        pairs = (
            pairs.group_by(["row", "item"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        item_offsets = np.searchsorted(
            pairs["row"].to_numpy(), np.arange(len(texts) + 1)
        )
        return {
            "n_words": pa.array(np.diff(words.bounds)),
            "spans": _hits_to_spans(
                np.flatnonzero(np.cumsum(coverage_deltas[:-1])), words.bounds
            ),
            "items": lists(pairs["item"].combine_chunks(), item_offsets),
        }

    def _lengths(self, windows: np.ndarray) -> np.ndarray:
        return self.windows.bounds[windows + 1] - self.windows.bounds[windows]

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join on the prefix tokens and yield (row, start position, window) candidates in bounded batches."""
        all_rows, all_positions, tokens = self.tokens.find(words)
        match_counts = self.posting_bounds[tokens + 1] - self.posting_bounds[tokens]
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(match_counts) // _CANDIDATES_PER_BATCH)
        )
        for batch in itertools.starmap(
            slice, itertools.pairwise([*batch_starts, len(tokens)])
        ):
            postings = concat_ranges(
                self.posting_bounds[tokens[batch]], match_counts[batch]
            )
            rows = np.repeat(all_rows[batch], match_counts[batch])
            windows = self.posting_windows[postings]
            starts = (
                np.repeat(all_positions[batch], match_counts[batch])
                - self.posting_offsets[postings]
            )
            # The bounds check also rules out texts shorter than the window.
            in_bounds = (starts >= words.bounds[rows]) & (
                starts + self._lengths(windows) <= words.bounds[rows + 1]
            )
            yield rows[in_bounds], starts[in_bounds], windows[in_bounds]

    def _contained(
        self, words: Words, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Check whether enough shingles of each window match at their offsets, comparing bytes rather than hashes."""
        lengths = self._lengths(windows)
        contained = np.zeros(len(windows), bool)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            offsets = np.arange(length)
            actual = words.spellings((starts[indices, None] + offsets).ravel())
            expected = self.windows.spellings(
                (self.windows.bounds[windows[indices], None] + offsets).ravel()
            )
            is_equal = (
                pc.equal(actual, expected)
                .to_numpy(zero_copy_only=False)
                .reshape(-1, length)
            )
            shingles = np.lib.stride_tricks.sliding_window_view(
                is_equal, min(length, self.shingle_words), axis=1
            )
            contained[indices] = (
                shingles.all(axis=2).sum(axis=1) >= self.required[windows[indices]]
            )
        return contained


def _hits_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert sorted positions in the flattened words to spans relative to each text."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions))) | run_start_mask(rows)
    )
    starts = positions[run_starts] - offsets[rows[run_starts]]
    spans = make_struct_array(
        start=starts, stop=starts + np.diff(run_starts, append=len(positions))
    )
    return lists(spans, np.searchsorted(rows[run_starts], np.arange(len(offsets))))
