import json

import pytest

from starledger.cli import build_parser, main
from tests.made_up_data import make_catalog_entry, make_message, record, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_publish_ingest_compact_and_report(tmp_path, capsys):
    entries = [
        make_catalog_entry(1),
        make_catalog_entry(2, language="Rust"),
        make_catalog_entry(3, language=None),
    ]
    entries.append(make_catalog_entry(4, stargazers_count=3))
    catalog_path = tmp_path / "catalog.json"
    catalog_path.write_text(
        "\n".join(json.dumps(entry, default=str) for entry in entries)
    )
    log_args = ["--log", str(tmp_path / "log")]
    as_of_args = ["--as-of", "2024-01-01"]
    table_args = [
        "--table",
        "command_line.repos",
        "--location",
        str(tmp_path / "table"),
    ]

    main(
        [
            "publish",
            "--catalog",
            str(catalog_path),
            "--catalog-format",
            "json",
            *as_of_args,
            *log_args,
        ]
    )
    main(["ingest", *log_args, *table_args, "--progress", str(tmp_path / "progress")])
    main(["compact", *table_args])
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "/table/generation-00000000-" in superseded_path
    main(["report", *table_args, *as_of_args, "--top-k", "1"])

    assert [line.split("\t") for line in capsys.readouterr().out.splitlines()] == [
        ["report", "language", "repo_count", "place"],
        ["top", "Go", "1", "1"],
        ["recent", "Go", "1", "1"],
        ["recent", "Rust", "1", "2"],
    ]


def test_feed_writes_files(spark, tmp_path):
    log_path = (
        write_tables(tmp_path / "data", repo_messages=[make_message(1)])
        + "/repo_messages.parquet"
    )
    out_dir = str(tmp_path / "out")
    main(
        [
            "feed",
            "--log",
            log_path,
            "--progress",
            str(tmp_path),
            "--format",
            "json",
            "--out",
            out_dir,
        ]
    )
    assert [row.asDict() for row in spark.read.json(out_dir).collect()] == [
        record(seq=1)
    ]


def test_run_passes_options_to_job(spark, tmp_path):
    messages = [make_message(1, stars=10), make_message(2, day=1, stars=20)]
    data_dir = write_tables(tmp_path / "data", repo_messages=messages)
    out_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "restore_table_as_of",
            "--data",
            data_dir,
            "--moment",
            "2024-01-02",
            "--out",
            out_dir,
        ]
    )
    assert [row.stars for row in spark.read.parquet(out_dir).collect()] == [10]


def test_run_requires_as_of_date(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["run", "recent_language_trends", "--data", "anywhere"]
        )
    assert "required: --as-of" in capsys.readouterr().err


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert "stream_poll_sessions" in capsys.readouterr().out
