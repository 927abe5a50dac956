"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)``.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables, stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from weekahead.llm.batches import configure_arrow_batch_size
from weekahead.llm.bpe import encode_documents, with_decoded_text
from weekahead.llm.embedding_duplicates import find_embedding_components
from weekahead.llm.lexicon import COMMON_INSULTS
from weekahead.llm.packing import pack_pieces, tokenize_into_pieces
from weekahead.llm.quality import fit_quality_model
from weekahead.llm.text_duplicates import find_near_duplicate_classes
from weekahead.llm.toxicity import fit_toxicity_model
from weekahead.llm.vocabulary import ID_TYPE
from weekahead.llm.warc import read_archives, write_archives
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import table_path

# The minimum score for a positive prediction, and the token id appended to each packed document.
DECISION_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, first configuring the session's Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with 5-word shingle similarity of at least 0.8 and flag those to keep."""
    return find_near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', latest, NULL) AS refers_to, NULL::VARCHAR AS problem
FROM payloads
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(docs_df, END_OF_DOCUMENT_ID)
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, docs_df.count()).select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "sequence_tokens", "padding"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    trusted_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
    )
    return _predict_labels(
        docs_df, held_out, fit_quality_model(docs_df, trusted_df).score("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(docs_df, labels_df, COMMON_INSULTS)
    return _predict_labels(docs_df, held_out, model.score("text"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 of both outputs."""
    encoded_df = encode_documents(read_corpus_table(spark, data_dir, "documents"))
    return with_decoded_text(encoded_df).select(
        "doc_id",
        (length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predict_labels(docs_df: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
