"""Cleans a document table and packs it into training sequences.

Each stage takes (spark, documents, folder) and works on what the stage before
kept. All but the last return the columns of their input; ``folder`` holds the
``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markovwatch.llm.decontamination import drop_contaminated
from markovwatch.llm.labelled import labelled_texts
from markovwatch.llm.packing import pack_documents
from markovwatch.llm.queries import LABELLED_ROWS, tokenizer_file
from markovwatch.llm.secret_scan import learn_random_strings, redact_secrets
from markovwatch.llm.simhash import drop_near_duplicates
from markovwatch.llm.stages import write_stage
from markovwatch.llm.toxicity import learn_lexicon, toxicity
from markovwatch.sources.tables import read_table

#: Documents of this toxicity and more are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the learnt lexicon finds toxic; null and empty texts stay."""
    sample, _ = write_stage(labelled_texts(documents, read_table(spark, folder, "labels"), "toxic", 4, 2, LABELLED_ROWS), "labelled")
    return documents.where(toxicity(F.col("text"), learn_lexicon(sample)) < TOXIC)


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(documents, shingle_words=3, distance=2)


def drop_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark passages in at least one word of twenty."""
    return drop_contaminated(documents, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Masks secrets inside the texts; ``n_chars``, if there, follows the new text."""
    clean = documents.withColumn("text", redact_secrets(F.col("text"), learn_random_strings(documents)))
    if "n_chars" in documents.columns:
        changed = F.length("text").cast(documents.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", changed)
    return clean


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens; one row per piece, with its token ids."""
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is stored and read by the next stage."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents, _ = write_stage(stage(spark, documents, folder), name)
    return documents
