from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from patentloom.operators.actions import create_local_df
from patentloom.schemas import INT, PATENTS, TEXT, define_table
from patentloom.sources.warehouse import Warehouse
from patentloom.store.merge import insert_new, upsert
from patentloom.store.tables import create_writable_copy
from tests.support import configured, make_store, patent, rows, write_parquet

PRICES = define_table("prices", ["item"], item=TEXT, price=INT)
STOCK = define_table("stock", ["item"], item=TEXT, amount=INT)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse é"))


@pytest.fixture
def prices(spark):
    return lambda *records: create_local_df(spark, records, PRICES.schema).coalesce(1)


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(PRICES).schema == PRICES.schema
    assert warehouse.read(PRICES).isEmpty()


def test_failed_transaction_rolls_back_all_tables(warehouse, prices):
    with warehouse.change() as txn:
        txn.append(PRICES, prices(("a", 1)))
    with pytest.raises(KeyboardInterrupt), warehouse.change() as txn:
        upsert(txn, PRICES, prices(("a", 2)))
        txn.append(STOCK, prices(("a", 5)).toDF(*STOCK.columns))
        raise KeyboardInterrupt
    assert rows(warehouse.read(PRICES)) == [("a", 1)]
    assert not warehouse.snapshot().has(STOCK)


def test_reads_are_snapshot_isolated(warehouse, prices):
    with warehouse.change() as txn:
        txn.replace(PRICES, prices(("a", 1)))
    snapshot_df = warehouse.read(PRICES)
    with warehouse.change() as txn:
        txn.replace(PRICES, prices())
    assert rows(snapshot_df) == [("a", 1)]
    assert rows(warehouse.read(PRICES)) == []


def test_stale_transaction_fails_after_concurrent_commit(warehouse, prices):
    with pytest.raises(FileExistsError), warehouse.change() as stale_txn:
        stale_txn.append(PRICES, prices(("slow", 1)))
        with warehouse.change() as concurrent_txn:
            concurrent_txn.append(PRICES, prices(("quick", 1)))
    assert rows(warehouse.read(PRICES)) == [("quick", 1)]


def test_insert_new_skips_existing_null_and_empty_keys(warehouse, prices):
    with warehouse.change() as txn:
        txn.append(PRICES, prices(("a", None), ("a", None)))
    source_df = prices(("a", 2), ("A", 3), ("", 4), (None, 5))
    for expected_inserted in (1, 0):
        with warehouse.change() as txn:
            result = insert_new(txn, PRICES, source_df)
        assert (result.inserted, result.skipped) == (
            expected_inserted,
            4 - expected_inserted,
        )
        assert rows(warehouse.read(PRICES)) == [("A", 3), ("a", None), ("a", None)]


def test_inserts_small_batch_into_large_table(spark, warehouse, prices, no_broadcasts):
    with warehouse.change() as txn:
        txn.append(
            PRICES, spark.range(20_000).selectExpr("string(id) AS item", "1 AS price")
        )
        result = insert_new(txn, PRICES, prices(("19999", 2), ("20000", 2)))
    assert (rows(result.rows), result.skipped) == ([("20000", 2)], 1)


def test_upsert_rewrites_only_affected_files(warehouse, prices, tmp_path):
    source_dir = tmp_path / "given data"
    write_parquet(source_dir / "touched.parquet", PRICES, [("a", 1), ("b", 1)])
    write_parquet(source_dir / "other.parquet", PRICES, [("c", 1)])
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}
    with warehouse.change() as txn:
        txn.adopt(PRICES, str(source_dir))

    for _ in range(2):
        with warehouse.change() as txn:
            upsert(txn, PRICES, prices(("a", None), ("d", 2)))
        assert rows(warehouse.read(PRICES)) == [
            ("a", None),
            ("b", 1),
            ("c", 1),
            ("d", 2),
        ]

    file_names = [
        name
        for (name,) in warehouse.read(PRICES).select("_metadata.file_name").collect()
    ]
    assert "other.parquet" in file_names and "touched.parquet" not in file_names
    assert original_contents == {
        file: file.read_bytes() for file in source_dir.iterdir()
    }


def test_snapshot_diff_reconstructs_both_snapshots(warehouse, prices, tmp_path):
    source_dir = tmp_path / "given 100% data"
    write_parquet(
        source_dir / "touched [1].parquet",
        PRICES,
        [("a", 1), ("b", 1), ("b", 1), (None, 1)],
    )
    write_parquet(source_dir / "retired.parquet", PRICES, [("c", 1)])
    write_parquet(source_dir / "other.parquet", PRICES, [("d", 1), ("", 1)])
    with warehouse.change() as txn:
        txn.adopt(PRICES, str(source_dir))
        upsert(txn, PRICES, prices(("c", 2)))
    with warehouse.change() as txn:
        upsert(txn, PRICES, prices(("a", 3), ("c", 3), ("e", 3)))
        upsert(txn, PRICES, prices(("e", 4)))

    retained_df = txn.kept_since(txn.base, PRICES)
    before_df = retained_df.union(txn.dropped_since(txn.base, PRICES))
    after_df = retained_df.union(txn.written_since(txn.base, PRICES))
    assert rows(retained_df) == [("", 1), ("d", 1)]
    assert rows(before_df) == rows(txn.base.read(PRICES))
    assert rows(after_df) == rows(warehouse.read(PRICES))


def test_compaction_preserves_rows_and_reduces_file_count(warehouse, prices):
    for price in range(4):
        with warehouse.change() as txn:
            txn.append(PRICES, prices((str(price), price)))
    rows_before = rows(warehouse.read(PRICES))
    with warehouse.change() as txn:
        txn.compact()
    assert rows(warehouse.read(PRICES)) == rows_before
    assert len(warehouse.read(PRICES).inputFiles()) == 1


@pytest.fixture
def many_files(spark, warehouse, no_broadcasts) -> Warehouse:
    patents = [patent(str(i), f"{2000 + i % 24}-06-01") for i in range(480)]
    with configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), warehouse.change() as txn:
        txn.append(PATENTS, make_store(spark, patents=patents).patents)
    return warehouse


def get_file_paths(patents_df) -> set[str]:
    return {uri for (uri,) in patents_df.select("_metadata.file_path").collect()}


def test_patents_are_clustered_by_filing_year(many_files):
    patents_df = many_files.read(PATENTS)
    assert len(get_file_paths(patents_df)) == 8
    assert len(get_file_paths(patents_df.filter("year(filing_date) = 2010"))) <= 2


def test_small_upsert_keeps_snapshot_compact_and_excludes_replaced_file(
    spark, many_files
):
    paths_before = get_file_paths(many_files.read(PATENTS))
    with many_files.change() as txn:
        upsert(
            txn, PATENTS, make_store(spark, patents=[patent("7", section="Y")]).patents
        )
    (replaced_uri,) = paths_before - get_file_paths(many_files.read(PATENTS))
    assert len(many_files.snapshot().paths[PATENTS.name]) == 4

    # Corrupt the replaced file to verify that it is no longer read.
    Path(unquote(urlparse(replaced_uri).path)).write_text("damaged")
    expected = [("G", 479), ("Y", 1)]
    assert rows(many_files.read(PATENTS).groupBy("cpc_section").count()) == expected
    writable_copy = create_writable_copy(spark, many_files.root)
    assert rows(writable_copy.read(PATENTS).groupBy("cpc_section").count()) == expected
    with many_files.change() as txn:
        txn.compact()
    assert rows(many_files.read(PATENTS).groupBy("cpc_section").count()) == expected
    assert len(many_files.snapshot().paths[PATENTS.name]) == 1
