"""Tests for full database exports, backups and diffs. All people and secrets are fictional."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tallyboard import Store
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.corrections import apply_sale_corrections
from tallyboard.plans.loading.masking import export_masked_copy
from tallyboard.plans.quality.backups import (
    DIFFERENCES,
    find_changed_rows,
    compare_with_backup,
    export_backup,
)
from tallyboard.schema import CORRECTIONS, SALES, STORED_TABLES
from tallyboard.sources import published
from tallyboard.sources.files import Folder
from tallyboard.specs import load_spec_sql
from tests.support.awkward import make_edge_case_rows
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.plans import count_files_read
from tests.support.shop import SHOP
from tests.support.tables import deliver, write_source


def read_files_recursively(folder: Path | str) -> dict[str, bytes]:
    files = filter(Path.is_file, Path(folder).rglob("*"))
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def list_parquet_names(folder: Path) -> set[str]:
    return {
        name for name in read_files_recursively(folder) if name.endswith(".parquet")
    }


def test_export_with_new_secret_replaces_all_previous_files(spark, shop, tmp_path):
    destination = tmp_path / "public" / "copy"
    workspace = tmp_path / "private"
    options = dict(destination=str(destination), workspace=str(workspace))
    export_masked_copy(spark, shop, secret="one", **options)
    original_files = list_parquet_names(destination)
    export_masked_copy(spark, shop, secret="two", **options)
    assert original_files.isdisjoint(list_parquet_names(destination))
    visible_names = {
        path.name for path in destination.iterdir() if not path.name.endswith(".crc")
    }
    assert visible_names == {
        "_masked_copy",
        *(f"{table.name}.parquet" for table in STORED_TABLES),
    }
    assert list(destination.parent.iterdir()) == [destination]
    (previous_version,) = (workspace / published.PREVIOUS_VERSIONS_FOLDER).iterdir()
    assert list_parquet_names(previous_version) == original_files


def test_interrupted_export_leaves_no_partial_output(
    spark, shop, tmp_path, monkeypatch
):
    destination = tmp_path / "copy"
    export_masked_copy(spark, shop, secret="one", destination=str(destination))
    original_files = read_files_recursively(destination)
    original_write = published._write
    original_move = Folder.move

    def fail_on_last_table(table, *args):
        if table is SALES:
            raise InterruptedError
        original_write(table, *args)

    def fail_between_moves(folder, *args):
        if published.STAGING_FOLDER in folder.path and not args[0]:
            raise InterruptedError
        original_move(folder, *args)

    faults = [
        (published, "_write", fail_on_last_table),
        (Folder, "move", fail_between_moves),
    ]
    for fault, expected_files in zip(faults, (original_files, {}), strict=True):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*fault)
            export_masked_copy(spark, shop, secret="two", destination=str(destination))
        assert read_files_recursively(destination) == expected_files
    retry_df = export_masked_copy(
        spark, shop, secret="two", destination=str(destination)
    )
    assert_same_rows(retry_df, export_masked_copy(spark, shop, secret="two"))


def test_different_export_types_do_not_overwrite_each_other(spark, shop, tmp_path):
    destination = str(tmp_path / "copy")
    export_backup(spark, shop, destination=destination)
    with pytest.raises(FileExistsError, match="_masked_copy"):
        export_masked_copy(spark, shop, secret="one", destination=destination)
    with pytest.raises(ValueError, match="outside"):
        export_backup(
            spark, shop, destination=destination, workspace=f"{destination}/old"
        )


def test_backup_diff_reports_all_change_types_without_leaking_credentials(
    spark, shop, shop_with
):
    agents, products, targets, sales = (list(rows) for rows in SHOP.values())
    agents[0] = (1000, "Eva", "Berg", "Eva.berg", "stolen-token")
    products[0] = (2000, "00000001", "Desk ", None, None, "100")
    products[1] = (2001, "00000002", "A&B <x> & <y>", None, "24x60", "49.99")
    folders = shop_with(
        sales_agents=agents[::-1],
        products=products,
        sales_targets=[*targets[1:], (1003, "2026-01-01", 1)],
        agent_sales=[(*sales[0][:4], "10"), *sales[1:], sales[1]],
    )
    files_before = read_files_recursively(shop), read_files_recursively(folders.source)
    assert collect_sorted_tuples(compare_with_backup(spark, folders, backup=shop)) == [
        (
            "agent_sales",
            "2020-12-31 23:59:59.999000|1000|2000",
            "updated",
            "unit_price",
            100,
            10,
        ),
        (
            "agent_sales",
            "2021-01-01 00:00:00.000000|1000|2000",
            "inserted",
            None,
            None,
            900,
        ),
        ("products", "2000", "updated", "product_name", 100, 100),
        ("products", "2001", "updated", "color,list_price", 50, Decimal("49.99")),
        ("sales_agents", "1000", "updated", "user_name,credential", None, None),
        ("sales_targets", "1000|2021-01-01", "deleted", None, 1000, None),
        ("sales_targets", "1003|2026-01-01", "inserted", None, None, 1),
    ]
    assert (
        read_files_recursively(shop),
        read_files_recursively(folders.source),
    ) == files_before
    written_rows = collect_sorted_tuples(
        spark.read.parquet(f"{folders.warehouse}/{DIFFERENCES.name}")
    )
    assert "token" not in str(written_rows)
    assert [json.loads(values)["color"] for values in written_rows[3][-2:]] == [
        "None",
        None,
    ]


def test_backup_diff_matches_sql_spec_on_edge_cases(spark, awkward, tmp_path):
    backup_rows = make_edge_case_rows()
    other_rows = make_edge_case_rows(seed=1)
    current_rows = {table.name: other_rows[table.name] for table in STORED_TABLES}
    sales = backup_rows[SALES.name]
    current_rows[SALES.name] = sales[::3] + [
        (*sale[:3], 1, sale[4]) for sale in sales[1::3]
    ]
    current_source = write_source(tmp_path, **current_rows)
    connection = connect_duckdb(current_source)
    connection.register(
        "backup_rows",
        connect_duckdb(awkward).sql(load_spec_sql("keyed_rows")).to_arrow_table(),
    )
    connection.sql(f"CREATE VIEW current_rows AS {load_spec_sql('keyed_rows')}")
    expected = connection.sql(load_spec_sql("row_differences")).to_arrow_table()
    assert set(expected["difference"].to_pylist()) == {"inserted", "deleted", "updated"}
    assert_same_rows(
        compare_with_backup(spark, current_source, backup=awkward), expected
    )


def test_diff_rescans_only_changed_day_partitions(spark, shop_with):
    folders = shop_with()
    apply_sale_corrections(spark, folders)
    old_table = ArchivableTable(Store(spark, folders), SALES)
    assert old_table.rows().count() == 9
    deliver(
        folders.source, CORRECTIONS, [(1, "2026-01-01", "delete", *SHOP[SALES.name][0])]
    )
    apply_sale_corrections(spark, folders)
    changed_df = find_changed_rows(
        SALES, old_table, ArchivableTable(Store(spark, folders), SALES)
    )
    assert count_files_read(changed_df, SALES.name) == changed_df.count() == 1


def test_missing_backup_table_raises_instead_of_reporting_deletions(
    spark, shop, tmp_path
):
    with pytest.raises(FileNotFoundError, match="sales_agents"):
        compare_with_backup(spark, shop, backup=str(tmp_path))
