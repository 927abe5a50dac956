"""Pretraining data pipeline: quality and toxicity filtering, deduplication and sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The two classifiers are
trained on the ``documents`` and ``labels`` tables in the corpus directory ``sf_dir``. All stages
except the last return a subset of their input rows with all columns unchanged, and an empty result
for an empty input. This module is part of ``weekahead.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from weekahead.llm.lexicon import COMMON_INSULTS
from weekahead.llm.packing import pack_pieces, tokenize_into_pieces
from weekahead.llm.quality import fit_quality_model
from weekahead.llm.queries import (
    DECISION_THRESHOLD,
    END_OF_DOCUMENT_ID,
    read_corpus_table,
)
from weekahead.llm.text_duplicates import drop_near_duplicates
from weekahead.llm.toxicity import fit_toxicity_model
from weekahead.sources.storage import join_path, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The filter depends only on the text, so duplicate rows are kept or dropped together.
    """
    high_quality_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        "quality = 1"
    )
    model = fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), high_quality_labels
    )
    return docs.filter(model.score("text") >= DECISION_THRESHOLD)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Null and blank texts are kept.

    The filter depends only on the text, so duplicate rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), labels, COMMON_INSULTS
    )
    return docs.filter(model.score("text") < DECISION_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and blank texts form a single group. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and position in a packed sequence.

    Every input row is packed. A null or empty text yields only the end-of-document token.
    """
    return pack_pieces(tokenize_into_pieces(docs, END_OF_DOCUMENT_ID), docs.count())


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(scratch_dir, stage_name))
        docs = spark.read.parquet(join_path(scratch_dir, stage_name))
    return docs
