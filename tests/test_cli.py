"""The command line drives the jobs against a warehouse folder."""

from __future__ import annotations

from conftest import folder

from tierline.cli import main
from tierline.schemas import HISTORY, HISTORY_SPEC, SALES, SALES_SPEC, SERVING_DISCOUNTS, USERS, USERS_SPEC
from tierline.sources.files import TableFolder
from tierline.sources.serving import SnapshotStore
from tierline.sources.warehouse import Warehouse


def test_refresh_then_compact(spark, scratch):
    tables = TableFolder(spark, folder("sf0.001"))
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_cli", staging="ods_cli_stg")
    wh.create(USERS_SPEC, tables.read("wh_users", USERS))
    wh.create(SALES_SPEC, tables.read("wh_sales", SALES))
    wh.create(HISTORY_SPEC, tables.read("ltv_history", HISTORY))
    common = ["--source", folder("sf0.001"), "--warehouse", f"{scratch}/wh", "--namespace", "ods_cli",
              "--serving", f"{scratch}/serving", "--run-time", "2025-10-08 07:00:00"]
    main(common + ["refresh", "--day", "2025-10-06"], spark=spark)
    served = SnapshotStore(spark, f"{scratch}/serving").read()
    users = wh.rows(USERS_SPEC).select("id").distinct().count()
    assert served.count() == users
    assert [str(r[0]) for r in served.select("stat_date").distinct().collect()] == ["2025-10-06"]
    main(common + ["compact", "--first", "2025-09-23", "--last", "2025-10-06"], spark=spark)
    history = wh.rows(HISTORY_SPEC)
    assert history.count() == history.select("user_id", "execution_day").distinct().count()


def test_first_run_on_an_empty_warehouse(spark, scratch):
    common = ["--source", folder("sf0.001"), "--warehouse", f"{scratch}/fresh", "--namespace", "ods_fresh",
              "--serving", f"{scratch}/serving", "--run-time", "2025-10-08 07:00:00"]
    main(common + ["load", "--table", "users", "--first", "2024-01-01", "--last", "2024-12-31"], spark=spark)
    main(common + ["load", "--table", "sales", "--first", "2025-03-01", "--last", "2025-03-03"], spark=spark)
    main(common + ["refresh", "--day", "2025-03-04"], spark=spark)
    wh = Warehouse(spark, f"{scratch}/fresh", namespace="ods_fresh", staging="ods_fresh_stg")
    served = SnapshotStore(spark, f"{scratch}/serving").read()
    assert served.count() == wh.rows(USERS_SPEC).select("id").distinct().count() > 0
    days = {p[1] for p in wh.partition_values("sales")}
    # Only days inside the loaded windows; the last window's second midnight has no sale here.
    assert {20250301, 20250302, 20250303, 20250304} <= days <= {20250301, 20250302, 20250303, 20250304, 20250305}


def test_catch_up_and_gated_runs_publish_discounts(spark, scratch, capsys):
    common = ["--source", folder("sf0.001"), "--warehouse", f"{scratch}/gated", "--namespace", "ods_gated", "--discounts",
              "--serving", f"{scratch}/serving", "--run-time", "2025-10-08 07:00:00"]
    main(common + ["load", "--table", "users", "--first", "2024-01-01", "--last", "2024-12-31"], spark=spark)
    main(common + ["catch-up", "--first", "2025-03-03", "--last", "2025-03-04"], spark=spark)
    main(common + ["gated", "--first", "2025-03-03", "--last", "2025-03-06"], spark=spark)
    report = [line.split()[:2] for line in capsys.readouterr().out.splitlines() if line.startswith("2025-")]
    assert report == [["2025-03-03", "done"], ["2025-03-04", "done"], ["2025-03-05", "held"], ["2025-03-06", "held"]]
    served = SnapshotStore(spark, f"{scratch}/serving", SERVING_DISCOUNTS).read()
    assert {str(r[0]) for r in served.select("stat_date").distinct().collect()} == {"2025-03-04"}
    assert served.where("discount_pct IS NULL").count() == 0 < served.count()
