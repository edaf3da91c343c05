import pytest

from nextshelf import cli
from tests.compare import collect_sorted_tuples


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "ROC curve" in descriptions["roc_curve"] and "baskets" not in descriptions


def test_query_writes_result_to_parquet(spark, rough_dir, tmp_path):
    cli.main(["query", "roc_curve", rough_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 101


def test_job_accepts_arguments_as_cli_options(spark):
    spark.createDataFrame([("a b",), ("a",)], "`1` string").createOrReplaceTempView(
        "few_orders"
    )
    cli.main(
        [
            "basket-rules",
            "--source-table",
            "few_orders",
            "--result-table",
            "few_rules",
            "--items-column",
            "1",
            "--min-count",
            "1",
        ]
    )
    assert collect_sorted_tuples(spark.table("few_rules")) == [
        ("a", "b", 1.0),
        ("b", "a", 1.0),
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_shows_defaults(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "default:" in capsys.readouterr().out
