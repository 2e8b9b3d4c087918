"""Streaming job that monitors ranking quality as labelled leads arrive."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.operators.folds import get_assignment_dates, assignment_date_predicate
from callfirst.operators.metrics import (
    DATE,
    average_precision,
    merge_score_steps,
    aggregate_score_steps,
)
from callfirst.plans.frames import with_sql_columns
from callfirst.schema import LABELLED_LEAD_SCHEMA, TARGET
from callfirst.sources.stored import StoredTable
from callfirst.streaming.runner import FILES_PER_BATCH, run_batches, stream_rows

_QUALITY_SCHEMA = "assignment_date date, leads bigint, positives bigint, target_rate double, ap double"


def stream_quality(
    spark: SparkSession,
    leads: str,
    output: str,
    score: str = "item_views_7d",
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain the daily positive rate and average precision (AP) of ``score`` in the ``quality`` table.

    AP is not additive across batches, but the counts per distinct score are. Those counts are stored,
    and metrics are recomputed only for the dates in each micro-batch.
    """
    steps_table = StoredTable(
        spark, f"{output}/steps", key=[DATE, "score"], bucket_by=[DATE]
    )
    quality_table = StoredTable(spark, f"{output}/quality", key=[DATE])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = aggregate_score_steps(batch_df, [DATE], score)
        steps_table.merge(
            counts_df, lambda partials_df: merge_score_steps(partials_df, [DATE]), label
        )
        affected_df = steps_table.read(counts_df.schema, near=batch_df).filter(
            assignment_date_predicate(get_assignment_dates(batch_df))
        )
        quality_table.add(
            with_sql_columns(
                average_precision(affected_df, [DATE]), target_rate="positives / leads"
            ),
            label,
        )

    stream_df = stream_rows(spark, leads, LABELLED_LEAD_SCHEMA, files_per_batch).select(
        DATE, TARGET, score
    )
    run_batches(stream_df, output, process_batch, follow)
    return quality_table.read(_QUALITY_SCHEMA)
