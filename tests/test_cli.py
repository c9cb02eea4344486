"""The command-line entry lists runnable jobs and writes a job's result."""

from __future__ import annotations

import uuid

import pytest

from ledgerline import cli


def test_jobs_needing_settings_are_not_offered():
    names = set(cli._jobs())
    assert "customer_revenue" in names and "top_products_report" in names
    assert "export_yearly_revenue" not in names


def test_cli_writes_a_result(spark, sf001, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex[:8]}"
    assert cli.main(["order_status_counts", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/shop_orders.parquet").select(
        "order_status"
    ).distinct().count()


def test_cli_passes_job_parameters(spark, sf001, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex[:8]}"
    items = spark.read.parquet(f"{sf001}/order_items.parquet").filter("order_item_subtotal is not null")
    one = items.agg({"order_item_order_id": "max"}).first()[0]
    assert cli.main(["order_revenue", sf001, "--set", f"order_id={one}", "--output", out]) == 0
    total = items.filter(items["order_item_order_id"] == one).agg({"order_item_subtotal": "sum"}).first()[0]
    assert spark.read.parquet(out).first()[-1] == total
    with pytest.raises(SystemExit, match="order_id"):
        cli.main(["order_revenue", sf001, "--set", "order=1"])


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "customer_revenue" in out and "Orders, revenue" in out
