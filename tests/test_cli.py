import pytest

from tillflow import cli
from tillflow.sinks.versions import VersionedFolder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)


def test_report_is_printed_and_published(spark, awkward_shop, output_dir, capsys):
    cli.main(
        ["last_stored_ids", "--data-dir", awkward_shop, "--output-dir", output_dir]
    )
    assert "shop_customers" in capsys.readouterr().out
    assert spark.read.parquet(VersionedFolder(spark, output_dir).current()).count() == 4


def test_consumer_accepts_custom_locations(
    spark, awkward_shop, empty_shop, tmp_path, output_dir
):
    locations = {
        "--data-dir": empty_shop,
        "--output-dir": output_dir,
        "--topic": f"{awkward_shop}/view_messages.parquet",
        "--store": tmp_path / "store",
        "--progress-dir": tmp_path / "offsets",
    }
    cli.main(
        [
            "ingest_product_views",
            *(f"{option}={location}" for option, location in locations.items()),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "store")).count() > 0
    assert (tmp_path / "offsets" / "product_views" / "commits" / "0").exists()


@pytest.mark.parametrize(
    ("arguments", "status"),
    [
        (["--help"], 0),
        (["revenue_trend", "--data-dir=x", "--every=1"], 2),
        (["import_collections"], 2),
    ],
)
def test_usage_exit_codes(arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == status
