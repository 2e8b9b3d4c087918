"""Batch scoring of leads with a saved model bundle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callfirst.learning.bundle import PROBABILITY, Bundle
from callfirst.operators.columns import require_unique_leads
from callfirst.operators.folds import get_assignment_dates, assignment_date_predicate
from callfirst.operators.metrics import DATE, with_queue_rank
from callfirst.plans.frames import create_local_dataframe, union_all
from callfirst.plans.parallel import parallel_map
from callfirst.plans.scratch import stage
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import read_events, read_leads, write_table

QUEUE_SCHEMA = "lead_id string, assignment_date date, score double, queue_rank bigint, day_leads bigint"


def score_leads(
    spark: SparkSession, bundle: str, leads: str, events: str, output: str
) -> DataFrame:
    """Write every lead's probability of success. Price percentiles are computed over all input leads."""
    leads_df = read_leads(spark, leads)
    require_unique_leads(leads_df)
    return write_table(
        Bundle.load(spark, bundle).score_leads(leads_df, read_events(spark, events)),
        output,
    )


def publish_queues(
    spark: SparkSession,
    bundle: str,
    leads: str,
    events: str,
    output: str,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Publish a ranked call queue for each date that lacks one, and rebuild the queues for dates in ``redo``.

    Each date is a separate batch with its own table, so an interrupted backfill resumes with the missing
    dates. Pending dates are still scored together so that the event log is read only once.
    """
    leads_df = read_leads(spark, leads)
    queues = {
        day: get_queue_table(spark, output, day)
        for day in get_assignment_dates(leads_df)
    }
    pending_dates = [
        day for day, queue in queues.items() if day in redo or not queue.exists()
    ]
    if pending_dates:
        pending_df = leads_df.filter(assignment_date_predicate(pending_dates))
        require_unique_leads(pending_df, [DATE, "lead_id"])
        scores_df = Bundle.load(spark, bundle).score_leads(
            pending_df, read_events(spark, events), batch=[DATE]
        )
        ranked_df = with_queue_rank(
            stage(scores_df.withColumnRenamed(PROBABILITY, "score"), "scores")
        )
        partitioned_df = stage(ranked_df, "queues", partition_by=[DATE])
        parallel_map(
            spark,
            lambda day: queues[day].replace(
                partitioned_df.filter(assignment_date_predicate([day]))
            ),
            pending_dates,
        )
    return union_all(
        [
            create_local_dataframe(spark, [], QUEUE_SCHEMA),
            *(queue.read(QUEUE_SCHEMA) for queue in queues.values()),
        ]
    )


def get_queue_table(spark: SparkSession, output: str, day: date) -> StoredTable:
    """Return the call queue table for ``day``."""
    return StoredTable(spark, f"{output}/{day}")
