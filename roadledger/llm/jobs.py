"""Jobs that run each operator with its production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn,
role, text). Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.chat import compute_chat_digests, format_chats
from roadledger.llm.decontamination import find_contamination
from roadledger.llm.line_templates import drop_recurring_lines
from roadledger.llm.minhash import MinHash, cluster_near_duplicates
from roadledger.llm.neighbours import PostingIndex
from roadledger.llm.pieces import encode_pieces
from roadledger.llm.quality import QualityModel, train_quality_model
from roadledger.llm.sharding import shard_by_bytes
from roadledger.llm.token_store import read_tokens, write_tokens
from roadledger.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    url_part,
)
from roadledger.llm.vocabularies import resolve_vocabulary_path
from roadledger.operators.joins import salted_join
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_SCORE_THRESHOLD = 0.7
SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids under ``tokens``, then read them back and return each document's offset and checksum."""
    tokens_dir = files.join(resolve_output_folder(spark, output_dir), "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokens_dir,
        resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    stored = read_tokens(spark, tokens_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to rules mined from the labels.

    The last number in a page's URL path is its document id. The page counts as a bad example if that document is
    labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_part(F.col("url"), "path"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_bad.alias("is_bad")
    )
    labelled = salted_join(
        pages.select("url", doc_id.alias("doc_id")).dropna(), labels, ["doc_id"]
    )
    return classify_urls(pages, mine_rules(labelled), SITE_RULES).drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, find five nearest neighbours for every 50th id, and report recall against brute force."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = PostingIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )
    return result.table.withColumn("measured_recall", F.lit(result.recall))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned text and dropped line numbers."""
    return drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to test the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on ``docs``, excluding the held-out labels."""
    return train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and predict 1 for those that meet the score threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_corpus_quality_model(spark, docs, data_dir).score(docs)
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    report = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    n_items = F.size("items").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_piece_ids(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def encode_piece_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded = encode_pieces(
        docs, resolve_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trips"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask over the assistant turns."""
    return format_chats(
        read_corpus_table(spark, data_dir, "conversations"),
        resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir),
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format the conversations and return digests of the text decoded from their token ids and loss masks."""
    tokenizer_file = resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    return compute_chat_digests(format_chats(turns, tokenizer_file), tokenizer_file)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size. The shard count is not meant to grow."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = shard_by_bytes(docs.select("doc_id", "text", checksum), 24)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        url_verdicts,
        texts_without_boilerplate,
        near_duplicates,
        benchmark_overlap,
        nearest_vectors,
        sentence_pieces,
        token_files,
        formatted_chats,
        document_shards,
    )
}
