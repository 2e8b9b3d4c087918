"""Run the corpus operators with production settings on a directory of ``<table>.parquet`` datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from callfirst.llm.archive_reader import read_indexes, read_records, resolve_revisits
from callfirst.llm.archive_writer import write_packages, list_committed_packages
from callfirst.llm.exact_dedup import HashIndex
from callfirst.llm.language import fit_language_model, identify_languages
from callfirst.llm.mixing import MixtureConfig, select_mixture
from callfirst.llm.packing import pack_documents
from callfirst.llm.simhash import cluster_near_duplicates
from callfirst.llm.token_store import read_documents, write_token_store
from callfirst.llm.toxicity import TOXICITY_THRESHOLD, fit_tagger, score_toxicity
from callfirst.llm.weak_labels import build_labelled_passages
from callfirst.plans.scratch import new_scratch_path

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
STORE_END_ID = 0

STANDARD_MIX = MixtureConfig(
    domains={f"src{n}": "books" for n in range(10, 15)}
    | {f"src{n}": "forums" for n in range(15, 20)},
    weights={"web": 5, "books": 3, "forums": 2, "*/en": 3},
    max_epochs=2,
    seed=42,
)
"""A corpus-sized token budget: 50% web, with English weighted 3x any other language in each domain."""

EXACT_DUPLICATES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY key) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(key) AS text_sha256
FROM keyed
WINDOW ranked AS (PARTITION BY key ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep from it."""
    index = HashIndex(spark, new_scratch_path(spark, "hash-index"))
    return index.insert(read_table(spark, data_dir, "documents")).drop("text_hash")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def round_trip_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grammar-compressed token store and read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"), store_path, STORE_END_ID
    )
    return read_documents(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def round_trip_warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP packages, with duplicate payloads as revisits, and read the WARC records back in place."""
    archive_dir = new_scratch_path(spark, "archives")
    write_packages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_records(
        read_indexes(list_committed_packages(spark, archive_dir)), with_payload=False
    )
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each piece's position."""
    return build_packing_plan(read_table(spark, data_dir, "documents")).drop("ids")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the standard sequence settings and add a checksum of each piece's ``ids``."""
    return pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans with a tagger trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    tagger = fit_tagger(
        build_labelled_passages(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by the standard mixture, with the epoch and number of tokens taken."""
    return select_mixture(read_table(spark, data_dir, "documents"), STANDARD_MIX).drop(
        "text_hash"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component, linking at Hamming distance <= 3."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
