"""One job per corpus operator over the tables in a folder.

Each job reads ``<folder>/<table>.parquet``, applies its operator with
production settings to the whole table and returns one row per document,
vector, piece or length. Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import scratch_path
from ..sources.tables import read_table
from .decontamination import benchmark_overlap
from .labelled import held_out, labelled_texts
from .language_id import language, learn_languages
from .packing import pack_documents
from .phrases import mine_phrases
from .quality import learn_quality, quality
from .secret_scan import RANDOM, learn_random_strings, secret_spans
from .simhash import simhash_groups
from .stages import write_stage
from .token_counts import context_totals, length_histogram
from .token_store import read_token_store, write_token_store
from .top_k_search import exact_top_k, integer_vectors
from .toxicity import learn_lexicon, toxicity
from .web_archive import read_index, read_records, write_archives

#: Labelled documents that the toxicity and quality classifiers are fitted on, at most.
LABELLED_ROWS = 12_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by credential shape, all places, and a digest of the shapes' places."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text"), learn_random_strings(documents)).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    shaped = F.filter("found", lambda s: s.kind != RANDOM)
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(shaped), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), count(RANDOM))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    unseen = held_out(F.col("doc_id"), 4, 2)
    network = learn_languages(documents.where(F.col("doc_id").isNotNull() & ~unseen))
    return documents.select("doc_id", unseen.alias("held_out"), language(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to a searchable store and read back from it."""
    path = scratch_path(spark, "tokens")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "embedding")
    return exact_top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sample, _ = write_stage(labelled_texts(documents, read_table(spark, folder, "labels"), "quality", 3, 1, LABELLED_ROWS), "labelled")
    scored = documents.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                              quality(F.col("text"), learn_quality(sample)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with the totals for every context limit."""
    histogram, _ = write_stage(length_histogram(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")), "lengths")
    return context_totals(histogram)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats windows of 13 benchmark words, and of which items."""
    overlap = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sample, _ = write_stage(labelled_texts(documents, read_table(spark, folder, "labels"), "toxic", 4, 2, LABELLED_ROWS), "labelled")
    scored = documents.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                              toxicity(F.col("text"), learn_lexicon(sample)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def list_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    found = mine_phrases(read_table(spark, folder, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2000)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and tells what each record holds once read back."""
    path = scratch_path(spark, "web_archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_records(read_index(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
