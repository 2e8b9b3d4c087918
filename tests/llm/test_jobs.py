"""Smoke-test every corpus job through the CLI on a small synthetic dataset."""

import json

from callfirst.cli import main
from callfirst.llm.jobs import JOBS
from tests.llm.corpus import documents, generate_text


def test_every_job_writes_its_output(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n % 5, 20)) for n in range(6)])
    page_exprs = ("doc_id AS page_id", "source AS url", "text AS html")
    turn_exprs = ("doc_id AS conv_id", "0 AS turn", "'user' AS role")
    docs.selectExpr("*", "0 AS toxic", *page_exprs, *turn_exprs).write.parquet(
        f"{tmp_path}/in"
    )
    (tmp_path / "recipe").write_text(json.dumps({"tokens": 10**6, "max_epochs": 3}))
    commands = {
        "package-pages --pages @in --output @packages": None,
        "read-packages --packages @packages/*.wacz": 6,
        "learn-languages --docs @in --model @languages": None,
        "label-languages --docs @in --model @languages --spans": 6,
        "learn-toxicity --docs @in --labels @in --model @tagger": None,
        "tag-toxicity --docs @in --model @tagger": 6,
        "drop-copies --docs @in --index @index": 5,
        "drop-copies --index @index --docs @in": 0,
        "drop-near-copies --docs @in": 5,
        "write-fingerprints --docs @in": 6,
        "mix-corpus --docs @in --recipe @recipe": 18,
        "pack-corpus --docs @in --capacity 4096 --end-id 0": 1,
        "store-tokens --docs @in --end-id 0 --output @store --show 1": None,
        "format-pairs --chosen @in --rejected @in": 6,
    }
    assert {command.split()[0].replace("-", "_") for command in commands} == {
        job.__name__ for job in JOBS
    }
    for n, (command, expected_count) in enumerate(commands.items()):
        command_line = (
            command if expected_count is None else f"{command} --output @out{n}"
        )
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()], JOBS)
        assert (
            expected_count is None
            or spark.read.parquet(f"{tmp_path}/out{n}").count() == expected_count
        ), command
