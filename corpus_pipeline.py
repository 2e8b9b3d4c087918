"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return input rows with every column
preserved, regardless of column names. Every stage treats null text as empty, processes text of any
length without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from callfirst.llm.documents import select_matching_rows
from callfirst.llm.exact_dedup import HashIndex
from callfirst.llm.mixing import mix_documents
from callfirst.llm.queries import STANDARD_MIX, build_packing_plan, read_table
from callfirst.llm.simhash import cluster_near_duplicates
from callfirst.llm.toxicity import fit_tagger, drop_toxic_documents
from callfirst.llm.weak_labels import build_labelled_passages
from callfirst.plans.scratch import new_scratch_path, short_lived_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic span, using a tagger trained on the labelled documents in ``sf_dir``.

    Empty texts are kept, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    passages_df = build_labelled_passages(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic_documents(docs, fit_tagger(passages_df))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null ids sort last. Empty and blank texts collapse to one row, as do identical rows.
    """
    return select_matching_rows(
        docs,
        HashIndex(spark, new_scratch_path(spark, "hash-index"))
        .insert(docs)
        .filter("kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHashes within Hamming distance 3.

    Null ids sort last. Texts with no words collapse to one row, as do identical rows.
    """
    return select_matching_rows(
        docs,
        cluster_near_duplicates(docs, shingle_words=3, max_distance=3)
        .filter("kept")
        .distinct(),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights. Each row appears zero, one or two times.

    A null language or source forms its own group. Duplicate rows and null ids get no special handling.
    """
    return mix_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids.

    An empty text yields only the end-of-text token. Duplicate rows are each packed, and null ids are preserved.
    """
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with short_lived_stages(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
