"""The command-line job runner drives the same jobs and prints their counts."""

from __future__ import annotations

import json

from tripmart.__main__ import main
from tripmart.plans import folder
from tripmart.sources.tables import read_by_month, read_gold
from tripmart.sources.workspace import new_workspace


def test_cli_runs_the_chain(spark, tiny_folder, capsys):
    root = new_workspace(spark, "test-cli")
    raw = [folder.table_path(tiny_folder, n) for n in folder.DELIVERIES]
    bronze = main(["bronze", "--raw", *raw, "--root", root])
    assert bronze["raw_rows"] == folder.raw(spark, tiny_folder).count()
    silver = main(["silver", "--root", root])
    assert silver["silver_rows"] == read_by_month(spark, f"{root}/silver").count()
    gold = main(["gold", "--root", root])
    assert set(gold) == {"hourly_metrics", "daily_metrics", "zone_metrics", "payment_metrics", "weekday_metrics"}
    main(["replace-delivery", "--root", root, "--superseded", "yellow_2024_02",
          "--revised", folder.table_path(tiny_folder, folder.REVISED_FEBRUARY)])
    main(["reprocess", "--root", root, "--months", "2024-02"])
    main(["refresh-gold", "--root", root, "--months", "2024-02"])
    daily = read_gold(spark, f"{root}/gold", "daily_metrics")
    assert daily.count() > 0
    printed = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    assert len(printed) == 6
