import pytest

from tillhouse import cli
from tillhouse.jobs import get_all_jobs
from tillhouse.sources.dataset import Dataset


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert get_all_jobs().keys() <= set(capsys.readouterr().out.split())


@pytest.mark.usefixtures("spark")
def test_prints_report_with_options_applied(corner, capsys):
    cli.main(["loyal_customers", corner, "--min-orders", "2"])
    assert "85.50" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_run_sql_queries_source_tables(corner, capsys):
    cli.main(["run_sql", corner, "SELECT max(price) FROM products"])
    assert "1990.99" in capsys.readouterr().out


def test_output_option_writes_parquet(spark, corner, target):
    cli.main(
        [
            "table_row_counts",
            corner,
            "--tables",
            "orders",
            "products",
            "--output",
            target,
        ]
    )
    assert dict(spark.read.parquet(target).collect()) == {"orders": 7, "products": 4}


def test_streaming_job_accepts_files_per_batch(spark, corner, target):
    cli.main(
        ["stream_pending_orders", corner, "--target", target, "--files-per-batch", "1"]
    )
    assert Dataset(spark, target)["live_pending_orders"].count() == 2


def test_reads_passphrase_from_environment(
    spark, corner, tmp_path, target, monkeypatch
):
    monkeypatch.setenv(cli.PASSPHRASE_ENV_VAR, "made up for the test")
    cli.main(["export_encrypted", corner, "--target", str(tmp_path / "export")])
    cli.main(["restore_backup", str(tmp_path / "export"), "--target", target])
    assert Dataset(spark, target)["orders"].count() == 7
