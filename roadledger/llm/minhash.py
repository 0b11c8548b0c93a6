"""Near-duplicate detection with MinHash LSH, verifying every match against the full shingle sets.

1. Compute each document's MinHash signature in a single scan, using universal hash functions over its shingles.
2. Deduplicate documents with identical shingle sets, keeping the first as the representative.
3. Bucket together documents whose signatures match on a whole band. Within a bucket, a pair becomes a candidate if
   its signatures match in enough positions to be consistent with the similarity threshold.
4. Group connected candidates into clusters. Only then fetch each text, once, for exact comparison within its cluster.
5. Compute connected components of the verified edges by alternating large-star and small-star steps.

``group_links`` runs steps 3 and 4 in tiles of bounded size, regardless of bucket or cluster size.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    lists,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from roadledger.llm.frames import ROW_COLUMN, pack, unpack
from roadledger.llm.group_links import find_spanning_edges
from roadledger.llm.tasks import make_arrow_udf
from roadledger.llm.words import Words, build_byte_class_table, mix, ngram_hashes
from roadledger.operators.graphs import contract_to_stars
from roadledger.operators.joins import Lookup, salted_join
from roadledger.sources.scratch import stage, stage_with_metrics

_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"

# Probability that the signature filter rejects a pair whose similarity is exactly at the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7
# Approximate limits on the members and shingles in a block. Each tile consists of two blocks.
_BLOCK_MEMBERS = 512
_SHINGLES_PER_BLOCK = 300_000
_CELLS_PER_BATCH = 1 << 22

_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``. With the defaults,
    that is 3e-6 at s = 0.8 and 7e-9 at s = 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and its offsets."""
        words = Words.of(pc.ascii_lower(texts), _WORD_BYTES)
        width = self.shingle_words
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
        starts = words.bounds + np.arange(len(words.bounds)) * width
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        shingles = mix(ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in itertools.pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit set digest, signature (a byte per MinHash) and band buckets."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles >> np.uint64(32)
        hashed = np.empty_like(shingles)
        minhashes = np.zeros((self.minima, len(texts)), np.uint64)
        # Multiply-add-shift, a strongly universal hash family on 32-bit keys (Dietzfelbinger, 1996).
        for row, (multiplier, increment) in zip(
            minhashes, np.random.PCG64(self.seed).random_raw((self.minima, 2))
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(
                hashed, offsets[non_empty]
            ) >> np.uint64(32)

        buckets = mix(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for rows in minhashes.reshape(self.band_rows, self.bands, -1):
            buckets = mix(buckets ^ rows)
        row_offsets = np.arange(len(texts) + 1)
        return make_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles[a:b])
                    for a, b in itertools.pairwise(offsets)
                ]
            ),
            signature=unflatten_bytes(
                minhashes.T.astype(np.uint8).ravel(), row_offsets * self.minima
            ).cast(pa.binary()),
            buckets=lists(buckets.T.ravel().view(np.int64), row_offsets * self.bands),
        )

    def fewest_agreements(self) -> int:
        """Return a high-probability lower bound on the number of matching MinHashes for a pair at the threshold."""
        n, p = self.minima, self.threshold
        binomial_cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > _SIGNATURE_FALSE_NEGATIVE_RATE
        )

    def agreements(self, signatures: pa.Array) -> np.ndarray:
        """Count the matching positions for every pair of signatures."""
        rows = flatten_bytes(signatures)[0].reshape(len(signatures), -1)
        batch_size = max(_CELLS_PER_BATCH // rows.size, 1)
        match_masks = (
            rows[start : start + batch_size, None] == rows
            for start in range(0, len(rows), batch_size)
        )
        return np.concatenate(
            [mask.view(np.uint8).sum(axis=2, dtype=np.uint16) for mask in match_masks]
        )

    def are_similar(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the pairs of texts whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = self.shingle_sets(texts)
        order = np.argsort(shingles)
        is_first = run_start_mask(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = offsets_to_row_indices(offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersection = np.zeros((len(texts), len(texts)), np.int64)
        batch_size = max(_CELLS_PER_BATCH // len(texts), 1)
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(columns // batch_size)), len(columns)]
        ):
            incidence = np.zeros(
                (len(texts), columns[stop - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        sizes = np.diff(offsets)
        np.fill_diagonal(intersection, sizes)
        return self.reaches_threshold(
            intersection, sizes[:, None] + sizes - intersection
        )

    def reaches_threshold(self, intersection: _Counts, union: _Counts) -> _Counts:
        """Check the Jaccard threshold in integer arithmetic, so rounding never drops a pair exactly at it."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def cluster_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of distinct shingles;
    a text shorter than the shingle width forms a single shingle. ``component_id`` is the smallest id in the document's
    connected component of the similarity graph, and the document with that id is marked ``kept``.

    Null or blank texts have an empty shingle set and match nothing. Rows with a null id also match nothing; they are
    kept and have no component. Rows that share an id count as one document, which can match through any of its texts.
    """
    member = F.xxhash64(id_col, text_col).alias("member")
    texts = docs.select(
        member, F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("payload")
    )
    sketch_udf = make_arrow_udf(
        docs.sparkSession, method.sketch, _SKETCH_SCHEMA, run_size=1 << 19
    )
    sketches = stage(
        texts.select("member", "id", sketch_udf("payload").alias("sketch")).select(
            "member", "id", "sketch.*"
        )
    )

    valid_sketches = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    dedup_aggs = (
        F.min("id").alias("low"),
        F.min_by("member", "id").alias("member"),
        F.count("*").alias("copies"),
    )
    deduplicated = stage(
        valid_sketches.groupBy("digest", "n_shingles", "signature", "buckets").agg(
            *dedup_aggs
        )
    )

    min_matches = method.fewest_agreements()
    find_isolated = partial(_find_isolated_members, texts=texts, method=method)
    buckets = deduplicated.select(
        F.explode("buckets").alias("group"),
        "member",
        F.lit(1 / _BLOCK_MEMBERS).alias("load"),
    )
    signatures = deduplicated.select(
        "member", F.col("member").alias("id"), F.col("signature").alias("payload")
    )
    candidate_edges = find_spanning_edges(
        buckets,
        signatures,
        lambda tile: method.agreements(tile) >= min_matches,
        find_isolated,
    )

    clustered = (
        contract_to_stars(candidate_edges)
        .select(F.explode(F.array("high", "low")), "low")
        .toDF("member", "group")
    )
    load = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / _BLOCK_MEMBERS)
    ).alias("load")
    members = clustered.dropDuplicates(["member"]).join(
        deduplicated.select("member", load), "member"
    )
    verified_edges = find_spanning_edges(
        stage(members), texts.dropna(), method.are_similar, find_isolated
    )
    duplicate_digests = deduplicated.where(F.col("copies") > 1).select("digest", "low")
    duplicate_edges = salted_join(
        valid_sketches.select("id", "digest"), duplicate_digests, ["digest"]
    ).select("id", "low")
    components = contract_to_stars(verified_edges.union(duplicate_edges)).toDF(
        "id", "low"
    )

    return salted_join(
        sketches.select("id", "n_shingles"), components, ["id"], "left"
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("low", "id").alias("component_id"),
        F.col("low").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows ``cluster_near_duplicates`` keeps, unchanged. For duplicate ids, keep the text that sorts last."""
    clusters = cluster_near_duplicates(
        docs, method, id_col=id_col, text_col=text_col
    ).select(id_col, "kept")
    id_counts = clusters.toDF("id", "kept").dropna().groupBy("id", "kept").count()
    duplicates = stage_with_metrics(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    joined = salted_join(
        pack(docs, id=F.col(id_col).cast("long")),
        duplicates.table.hint("shuffle_hash"),
        ["id"],
        "left",
    )
    deduplicated = joined.where(F.col("kept").isNull()).select(ROW_COLUMN)
    if duplicates.totals["repeated"]:
        max_text_row = F.max_by(
            ROW_COLUMN, F.struct(F.col(ROW_COLUMN)[text_col])
        ).alias(ROW_COLUMN)
        deduplicated = deduplicated.union(
            joined.where("kept").groupBy("id").agg(max_text_row).select(ROW_COLUMN)
        )
    return unpack(deduplicated)


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return the members that have too many unshared shingles to meet the threshold with any other member.

    This prunes, in linear time, large groups of documents that only have a long passage in common.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = method.shingle_sets(batch)
        return lists(shingles.view(np.int64), offsets)

    shingles = make_arrow_udf(texts.sparkSession, compute_shingles, "array<long>")(
        "payload"
    ).alias("shingles")
    shingle_sets = (
        Lookup.of(members)
        .join_to(texts, ["member"], "left_semi")
        .select("member", shingles)
    )
    exploded = shingle_sets.withColumn("size", F.size("shingles")).select(
        "member", "size", F.explode("shingles").alias("shingle")
    )
    sole_member = F.when(F.min("member") == F.max("member"), F.min("member")).alias(
        "member"
    )
    unshared = (
        exploded.groupBy("shingle")
        .agg(sole_member, F.max("size").cast("long").alias("size"))
        .dropna()
    )
    can_match = method.reaches_threshold(F.col("size") - F.col("count"), F.col("size"))
    return unshared.groupBy("member", "size").count().where(~can_match).select("member")
