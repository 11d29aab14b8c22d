"""The command-line entry point drives the same jobs."""

from __future__ import annotations

from hedonic.__main__ import main
from hedonic.plans.model import read_metrics
from hedonic.storage import new_output_path, table_path


def test_train_then_score(spark, small):
    out = new_output_path(spark, "test-cli")
    main(["train", "--sales", table_path(small, "house_sales"), "--grid", table_path(small, "tuning_grid"), "--out", out])
    assert read_metrics(spark, f"{out}/model").count() == 1
    main(["score", "--sales", table_path(small, "house_sales"), "--model", f"{out}/model", "--out", f"{out}/scored"])
    assert spark.read.parquet(f"{out}/scored").count() > 0
    main(["backfill", "--topic", table_path(small, "listing_messages"), "--model", f"{out}/model", "--out", f"{out}/routed"])
    assert spark.read.parquet(f"{out}/routed").select("outcome").distinct().count() == 2
