"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm import jobs
from roadledger.llm.decontamination import drop_contaminated
from roadledger.llm.frames import pack, unpack
from roadledger.llm.line_templates import drop_recurring_lines
from roadledger.llm.minhash import MinHash, drop_near_duplicates
from roadledger.sources.scratch import discard, new_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no training labels."""
    model = jobs.fit_corpus_quality_model(spark, docs, sf_dir)
    if not model.weights.any():
        return docs
    return unpack(
        model.score(_pack_documents(docs)).where(
            F.col("score") >= jobs.QUALITY_SCORE_THRESHOLD
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line only in its first document, and drop documents that become blank as a result."""
    deduplicated_df = drop_recurring_lines(_pack_documents(docs), keep_first=True)
    filtered_df = deduplicated_df.where(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack(filtered_df, {"text": F.col("text"), **length_update})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text."""
    return jobs.encode_piece_ids(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared scratch directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, stage_fn in STAGES:
        stage_dir = new_folder(spark, stage_name)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir)
        if previous_dir:
            discard(spark, previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each row, exposing ``doc_id`` and ``text``, so operator outputs cannot overwrite the original columns."""
    return pack(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode what is left."
    )
    parser.add_argument(
        "input_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    with scratch_scope(spark):
        run(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
