import json

import pandas as pd
import pytest

from fitloom import cli
from tests.support.compare import PACKAGE, load


def parse_printed_report(capsys) -> dict:
    return json.loads(capsys.readouterr().out.splitlines()[-1])


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in cli.JOBS)], ids=str
)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: fitloom")


def test_every_query_is_documented():
    query_docs = (PACKAGE.parent / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.find_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_query_writes_to_catalog_table(spark, odd_dir):
    cli.main(
        ["query", "card_preview", "--data", odd_dir, "--target-table", "previewed"]
    )
    assert spark.table("previewed").count() == 5


def test_load_query_writes_target_and_quarantine(spark, odd_dir, tmp_path):
    cli.main(
        f"query bank_csv_load --data {odd_dir} --target {tmp_path}/good --quarantine {tmp_path}/bad".split()
    )
    assert pd.read_parquet(tmp_path / "good").id.notna().all()
    assert "bad_id" in set(pd.read_parquet(tmp_path / "bad").reason)


def test_stream_resumes_from_checkpoint_without_duplicates(spark, odd_dir, tmp_path):
    for _ in range(2):
        cli.main(
            f"query stream_arrival_scores --data {odd_dir} --state-dir {tmp_path}".split()
        )
    assert pd.read_parquet(tmp_path / "table").message_id.is_unique


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main("query card_preview --data tables --state-dir state".split())
    assert "card_preview takes no --state-dir" in capsys.readouterr().err


def test_query_exits_with_error_when_target_exists(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(f"query card_preview --data {odd_dir} --target {tmp_path}".split())
    assert "already exists" in capsys.readouterr().err


def test_job_prints_report_and_writes_output(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "spend-regression",
            "--source",
            f"{odd_dir}/shop_members.parquet",
            "--target",
            str(tmp_path / "rows"),
        ]
    )
    assert (
        parse_printed_report(capsys)["held_out"]["row_count"]
        == pd.read_parquet(tmp_path / "rows").held_out.sum()
    )


def test_train_accepts_csv_options(spark, odd_dir, tmp_path, capsys):
    load(odd_dir, "shop_members").to_csv(tmp_path / "members.csv", sep=";", index=False)
    source_args = f"--source {tmp_path}/members.csv --source-format csv --source-option sep ; --source-option multiLine true"
    model_args = "--label yearly_amount_spent --learner linear --key member_id --drop store_id email address"
    cli.main(
        f"train {source_args} --target {tmp_path}/scores {model_args} --test-share 0.5".split()
    )
    report = parse_printed_report(capsys)
    assert report["slot_count"] == 4
    assert report["test_rows"] == len(pd.read_parquet(tmp_path / "scores"))
    assert report["test_rows"] == pytest.approx(report["train_rows"], rel=0.4)
