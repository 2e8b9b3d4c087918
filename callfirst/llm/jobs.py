"""Job entry points that run the corpus operators on Parquet tables and write to a new output folder."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.filesystem import read_json
from callfirst.llm.archive_reader import (
    find_packages,
    read_indexes,
    read_records,
    resolve_revisits,
)
from callfirst.llm.archive_writer import write_packages, list_committed_packages
from callfirst.llm.documents import select_matching_rows
from callfirst.llm.exact_dedup import MAX_BUCKET_BYTES, HashIndex
from callfirst.llm.imatch import build_lexicon, compute_fingerprints
from callfirst.llm.language import LanguageModel, fit_language_model, identify_languages
from callfirst.llm.mixing import MixtureConfig, mix_documents
from callfirst.llm.packing import assemble_sequences, pack_documents
from callfirst.llm.preferences import ChatTemplate, format_preferences
from callfirst.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, cluster_near_duplicates
from callfirst.llm.token_store import read_documents, write_token_store
from callfirst.llm.toxicity import Tagger, fit_tagger, score_toxicity
from callfirst.llm.weak_labels import build_labelled_passages
from callfirst.sources.tables import write_table


def package_pages(
    spark: SparkSession, pages: str, output: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write web pages as WARC records in ZIP packages, storing duplicate payloads as revisit records."""
    write_packages(spark.read.parquet(pages), output, min_revisit_bytes)
    return list_committed_packages(spark, output)


def read_packages(
    spark: SparkSession, packages: str, output: str, where: str = "true"
) -> DataFrame:
    """Extract records from ZIP packages matching a pattern into a table. ``where`` filters the indexes, e.g. by url."""
    index_df = read_indexes(find_packages(spark, packages)).filter(where)
    return write_table(resolve_revisits(read_records(index_df)), output)


def learn_languages(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Train a language identification model on documents with a lang label and save it as JSON."""
    language_model = fit_language_model(docs_df := spark.read.parquet(docs))
    language_model.save(spark, model)
    return identify_languages(docs_df, language_model)


def label_languages(
    spark: SparkSession, docs: str, model: str, output: str, spans: bool = False
) -> DataFrame:
    """Predict each document's language with a saved model and write the results."""
    return write_table(
        identify_languages(
            spark.read.parquet(docs), LanguageModel.load(spark, model), spans
        ),
        output,
    )


def learn_toxicity(
    spark: SparkSession, docs: str, labels: str, model: str
) -> DataFrame:
    """Train the span tagger on document-level toxicity labels and save it as JSON."""
    tagger = fit_tagger(
        build_labelled_passages(
            docs_df := spark.read.parquet(docs), spark.read.parquet(labels)
        )
    )
    tagger.save(spark, model)
    return score_toxicity(docs_df, tagger)


def tag_toxicity(spark: SparkSession, docs: str, model: str, output: str) -> DataFrame:
    """Write each document's toxicity score and toxic spans using a saved tagger."""
    return write_table(
        score_toxicity(spark.read.parquet(docs), Tagger.load(spark, model)), output
    )


def drop_copies(
    spark: SparkSession,
    docs: str,
    index: str,
    output: str,
    bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Insert documents into a hash index and write those that survive exact deduplication."""
    docs_df = spark.read.parquet(docs)
    return write_table(
        select_matching_rows(
            docs_df,
            HashIndex(spark, index, bucket_bytes).insert(docs_df).filter("kept"),
        ),
        output,
    )


def drop_near_copies(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Write one document per near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        docs_df := spark.read.parquet(docs), shingle_words, max_distance
    )
    return write_table(
        select_matching_rows(docs_df, clusters_df.filter("kept").distinct()), output
    )


def write_fingerprints(spark: SparkSession, docs: str, output: str) -> DataFrame:
    """Write each document's I-Match fingerprint using a lexicon built from the same documents."""
    return write_table(
        compute_fingerprints(
            docs_df := spark.read.parquet(docs), build_lexicon(docs_df)
        ),
        output,
    )


def mix_corpus(
    spark: SparkSession,
    docs: str,
    recipe: str,
    output: str,
    vocabulary: str | None = None,
) -> DataFrame:
    """Resample documents according to the JSON mixture config at ``recipe`` and write the result."""
    return write_table(
        mix_documents(
            spark.read.parquet(docs),
            MixtureConfig(**read_json(spark, recipe)),
            vocabulary,
        ),
        output,
    )


def pack_corpus(
    spark: SparkSession,
    docs: str,
    output: str,
    capacity: int,
    end_id: int,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write packed training sequences of at most ``capacity`` token IDs."""
    packed_df = pack_documents(spark.read.parquet(docs), capacity, end_id, vocabulary)
    return write_table(assemble_sequences(packed_df), output)


def store_tokens(
    spark: SparkSession,
    docs: str,
    output: str,
    end_id: int,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the documents' token IDs to a grammar-compressed token store."""
    write_token_store(spark.read.parquet(docs), output, end_id, vocabulary)
    return read_documents(spark, output)


def format_pairs(
    spark: SparkSession,
    chosen: str,
    rejected: str,
    output: str,
    template: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write a prompt and two masked completions per conversation. ``template`` is the path to a JSON chat template."""
    chat_template = (
        ChatTemplate(**read_json(spark, template)) if template else ChatTemplate()
    )
    return write_table(
        format_preferences(
            *map(spark.read.parquet, (chosen, rejected)), chat_template, vocabulary
        ),
        output,
    )


JOBS = (
    package_pages,
    read_packages,
    learn_languages,
    label_languages,
    learn_toxicity,
    tag_toxicity,
    drop_copies,
    drop_near_copies,
    write_fingerprints,
    mix_corpus,
    pack_corpus,
    store_tokens,
    format_pairs,
)
