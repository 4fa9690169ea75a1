import shutil
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ridemill.errors import ConcurrentWriteError, MissingColumnsError
from ridemill.plans import validation
from ridemill.sources.keyed import KeyedTable
from ridemill.sources.store import Store
from ridemill.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_replace_changes_schema_without_affecting_existing_readers(spark, store):
    original_df = store.replace("t", spark.range(3))
    store.replace("t", spark.range(2).selectExpr("string(id) AS `odd. name`"))
    assert sorted(Store(spark, store.location).read("t").collect()) == [("0",), ("1",)]
    assert original_df.count() == 3


def test_failed_transaction_commits_nothing(spark, store):
    store.replace("a", spark.range(3))
    with pytest.raises(Exception, match="boom"), store.transaction() as transaction:
        transaction.append("a", spark.range(5))
        transaction.properties["step"] = 1
        transaction.replace(
            "b", spark.range(5).selectExpr("if(id = 4, raise_error('boom'), id) v")
        )
    snapshot = store.snapshot()
    assert (
        snapshot.read("a").count() == 3
        and not snapshot.has("b")
        and not snapshot.properties
    )


def test_conflicting_commit_raises_concurrent_write_error(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.replace("t", spark.range(1))
        store.replace("t", spark.range(2))
    assert store.read("t").count() == 2


def test_append_resolves_columns_by_name_and_rejects_mismatches(spark, store):
    with store.transaction() as transaction:
        transaction.append("t", spark.sql("SELECT 1 AS a, 2 AS b"))
        transaction.append("t", spark.sql("SELECT 4 AS b, int(NULL) AS a"))
        with pytest.raises(ValueError, match="columns"):
            transaction.append("t", spark.sql("SELECT 1 AS a, 2 AS c"))
    assert_same_rows(store.read("t").collect(), [(1, 2), (None, 4)])


def test_store_can_be_compacted_and_copied(spark, store, tmp_path):
    with store.transaction() as transaction:
        for start in range(3):
            transaction.append("t", spark.range(start, 9, 3))
        transaction.compact("t")
    copied_df = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    ).read("t")
    assert ["/copy/" in path for path in copied_df.inputFiles()] == [True]
    assert sorted(row.id for row in copied_df.collect()) == list(range(9))


def test_upsert_rewrites_only_affected_buckets(spark, store):
    table = KeyedTable("t", ["id"], bucket_by="id div 10")
    with store.transaction() as first_txn:
        table.upsert(first_txn, spark.range(30).withColumn("v", lit("old")))
    with store.transaction() as second_txn:
        table.upsert(second_txn, spark.range(28, 32).withColumn("v", lit("new")))
    assert len(set(first_txn.folders("t")) & set(second_txn.folders("t"))) == 2
    assert sorted(store.read("t").collect()) == [
        (n, "old" if n < 28 else "new") for n in range(32)
    ]


def test_repeated_appends_are_auto_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("ridemill.sources.store.FOLDERS_PER_MERGE", 3)
    for version in range(11):
        with store.transaction() as transaction:
            assert transaction.version == version
            transaction.append("t", spark.range(version, version + 1, numPartitions=1))
        assert len(transaction.folders("t")) <= 4
    assert sorted(row.id for row in store.read("t").collect()) == list(range(11))


def test_multi_partition_upsert_avoids_one_file_per_task_and_bucket(spark, store):
    table = KeyedTable("t", ["id"], bucket_by="id div 100")
    with store.transaction() as transaction:
        table.upsert(transaction, spark.range(1000).withColumn("v", lit(0)))
        table.upsert(
            transaction, spark.range(1000).withColumn("v", lit(1)).repartition(6)
        )
    assert len(store.read("t").inputFiles()) < 20
    assert store.read("t").groupBy("v").count().collect() == [(1, 1000)]


def test_upsert_with_new_columns_evolves_schema(spark, store):
    table = KeyedTable("t", ["id"], bucket_by="id")
    with store.transaction() as transaction:
        table.upsert(transaction, spark.sql("SELECT id, 'a' AS old FROM range(2)"))
        table.upsert(transaction, spark.sql("SELECT 'b' AS new, id FROM range(1, 3)"))
    assert sorted(store.read("t").collect()) == [
        (0, "a", None),
        (1, "a", "b"),
        (2, None, "b"),
    ]


def test_missing_required_column_prevents_staging(spark, small_dir, store, tmp_path):
    raw_df = read_table(spark, small_dir, "bookings_raw")
    raw_df.drop("avg_ctat").write.parquet(str(tmp_path / "bookings_raw.parquet"))
    with pytest.raises(MissingColumnsError, match="avg_ctat"):
        validation.clean_bookings_strict(spark, str(tmp_path), store.location)
    assert not store.snapshot().has(validation.STAGING_TABLE)
