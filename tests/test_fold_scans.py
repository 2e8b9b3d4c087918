"""Reading one split of a fold from the stored training table does not scan the leads of all other dates."""

from datetime import date

from callfirst.jobs.training import training_table
from callfirst.operators.folds import assignment_date_predicate
from callfirst.schema import EVENT_SCHEMA
from tests.scans import watching_scans

LEADS, DAYS = 40_000, 5


def test_date_filter_skips_other_dates(spark, tmp_path, monkeypatch):
    spark.range(0, LEADS, 1, 1).selectExpr(
        "string(id) AS lead_id",
        f"date_add(DATE '2025-01-01', int(id % {DAYS})) AS assignment_date",
        "CAST(assignment_date AS timestamp_ntz) AS assignment_ts",
        "int(id % 2) AS target",
    ).write.parquet(f"{tmp_path}/leads")
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    monkeypatch.setattr("callfirst.jobs.training.model_input", lambda leads, *_: leads)
    table = training_table(spark, f"{tmp_path}/leads", f"{tmp_path}/events")

    with watching_scans(spark, tmp_path / "log") as scans:
        rows = table.filter(assignment_date_predicate([date(2025, 1, 3)])).collect()
    assert sorted(int(row.lead_id) for row in rows) == list(range(2, LEADS, DAYS))
    assert len(rows) <= sum(scans.by_location.values()) < 2 * len(rows)
    assert table.count() == LEADS
