import pytest

from tests.support import write_tables
from tillhouse.cli import main


def test_warehouse_state_persists_across_commands(spark, small_dir, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", str(tmp_path), "--history", small_dir])
        return capsys.readouterr().out

    assert "'loaded'" in run_cli("load", "product", "--inbox", small_dir)
    assert run_cli("load", "product", "--inbox", small_dir) == "{}\n"
    assert "'total_changes': 0" not in run_cli("advance", "--as-of", "2026-01-05 02:00")
    assert "'total_changes': 0" in run_cli("advance", "--as-of", "2026-01-05 02:00")
    assert (
        run_cli("backfill", "--first-day", "2026-01-01", "--last-day", "2026-01-02")
        == "2 days processed\n"
    )
    assert "2190" in run_cli("build", "--select", "dim_date")
    assert spark.table("marts.dim_date").count() == 2190


def test_query_writes_to_output_path(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "plans.funnels.conversion_funnel",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "funnel"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 5


def test_unknown_query_is_usage_error(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "plans.sales.nothing", "--data", small_dir])
    assert "there is no query" in capsys.readouterr().err


def test_reports_respect_as_of_time(spark, tmp_path, capsys):
    orders = [("EARLY", "2025-10-01 09:00"), ("LATE", "2025-11-01 09:00")]
    data_dir = write_tables(
        tmp_path,
        shop_orders=orders,
        login_events=[(1, "2025-10-01 23:00"), (2, "2025-11-01")],
    )

    def run_cli(*args):
        main([*args, "--data", data_dir])
        return capsys.readouterr().out

    past_output, current_output = (
        run_cli("query", "plans.order_state.open_orders_due", "--as-of", as_of)
        for as_of in ("2025-10-15", "now")
    )
    assert (
        "EARLY" in past_output
        and "LATE" not in past_output
        and "LATE" in current_output
    )
    assert "2025-10-01|2025-10-01" in run_cli(
        "query", "plans.logins.login_summary", "--as-of", "2025-10-01 12:00"
    )
    assert "LATE" in run_cli("report")
    with pytest.raises(SystemExit):
        run_cli("query", "plans.sales.daily_revenue", "--as-of", "now")
