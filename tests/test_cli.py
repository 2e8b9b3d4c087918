import json
from datetime import date, datetime
from pathlib import Path

import pytest

from callfirst.cli import JOBS, build_parser, main
from callfirst.operators.event_spec import column_label
from callfirst.plans.scratch import get_shared_folder
from callfirst.schema import EVENT_SCHEMA, LABELLED_LEAD_SCHEMA
from tests.support import write_parquet


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    paths = ["--bundle", "b", "--leads", "l", "--events", "e", "--output", "o"]
    assert build_parser().parse_args(
        ["publish-queues", *paths, "--redo", "2025-04-02"]
    ).redo == [date(2025, 4, 2)]
    assert (
        build_parser().parse_args(["train-bundle", *paths[:6], "--rounds", "5"]).rounds
        == 5
    )


def test_frozen_vocabulary_determines_model_input_columns(spark, awkward_dir, tmp_path):
    tables = {
        "--train": "train_leads",
        "--test": "test_leads",
        "--events": "lead_events",
    }
    input_args = [
        arg
        for option, table in tables.items()
        for arg in (option, f"{awkward_dir}/{table}.parquet")
    ]
    main(["freeze-vocabulary", *input_args, "--output", f"{tmp_path}/frozen"])
    spec_path = f"{tmp_path}/frozen/event_spec.json"
    main(
        [
            "build-model-input",
            *input_args,
            "--output",
            str(tmp_path),
            "--event-spec",
            spec_path,
        ]
    )
    features = [
        entry["feature"]
        for entry in json.loads((tmp_path / "features.json").read_text())
    ]
    assert f"ev_{column_label('a.b')}_c_7d" in features
    assert set(features) < set(spark.read.parquet(f"{tmp_path}/table").columns)


def test_pipeline_learns_custom_event_types_and_cleans_up_scratch_files(
    spark, tmp_path
):
    leads, events = [], []
    for n in range(200):
        assignment_ts = datetime(2025, 1, 2 + n % 5)
        time_fields = {
            "assignment_ts": assignment_ts,
            "assignment_date": assignment_ts.date(),
        }
        leads.append({"lead_id": str(n), "target": n % 2} | time_fields)
        # The classes differ only in their event type and context proportions, not in the latest or most frequent value.
        for hour, event_type in enumerate(
            ["test drive" if n % 2 else "brochure", "visit", "visit"]
        ):
            events.append(
                (
                    str(n),
                    datetime(2025, 1, 1, hour),
                    event_type,
                    f"via {event_type}",
                    None,
                    None,
                )
            )
    leads_path = write_parquet(tmp_path / "leads.parquet", leads, LABELLED_LEAD_SCHEMA)
    event_args = [
        "--events",
        write_parquet(tmp_path / "events.parquet", events, EVENT_SCHEMA),
    ]
    split_args = ["--train", leads_path, "--test", leads_path, *event_args]
    spec_args = ["--event-spec", f"{tmp_path}/event_spec.json"]
    fit_args = [
        "--leads",
        leads_path,
        *event_args,
        *spec_args,
        "--features",
        f"{tmp_path}/kept_features.json",
    ]
    initial_scratch_files = set(Path(get_shared_folder(spark)).rglob("part-*"))

    main(["freeze-vocabulary", *split_args, "--output", str(tmp_path)])
    main(
        [
            "select-features",
            *split_args,
            *spec_args,
            "--output",
            str(tmp_path),
            "--rounds",
            "3",
        ]
    )
    main(
        [
            "tune-settings",
            *fit_args,
            "--output",
            str(tmp_path),
            "--trials",
            "1",
            "--max-rounds",
            "1",
        ]
    )
    main(
        [
            "train-bundle",
            *fit_args,
            "--bundle",
            f"{tmp_path}/bundle",
            "--rounds",
            "2",
            "--seeds",
            "1",
        ]
    )
    main(
        [
            "score-leads",
            "--leads",
            leads_path,
            *event_args,
            "--bundle",
            f"{tmp_path}/bundle",
            "--output",
            f"{tmp_path}/scores",
        ]
    )

    selected_features = [
        entry["feature"]
        for entry in json.loads((tmp_path / "kept_features.json").read_text())
    ]
    assert all("test_drive" in name or "brochure" in name for name in selected_features)
    assert all(
        round(score) == int(lead) % 2
        for lead, score in spark.read.parquet(f"{tmp_path}/scores").collect()
    )
    assert set(Path(get_shared_folder(spark)).rglob("part-*")) == initial_scratch_files


def test_fold_validation_split_is_readable_from_its_own_partition(
    spark, sample_dir, tmp_path
):
    main(
        [
            "write-folds",
            "--leads",
            f"{sample_dir}/train_leads.parquet",
            "--output",
            f"{tmp_path}/folds",
        ]
    )
    [partition_dir] = tmp_path.glob("folds/*/*/fold2=valid")
    assert (
        spark.read.parquet(str(partition_dir))
        .select("assignment_date")
        .distinct()
        .count()
        == 3
    )
