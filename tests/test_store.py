import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyport.storage.scratch import get_checkpoint_folder
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, frame

SCHEMA = "key string, value bigint"


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.folder.locate(""))


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace(a=spark.range(2), b=spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            a=spark.range(9), b=spark.range(9).filter("assert_true(id < 5) IS NULL")
        )
    assert (
        reopen_store(store).read("a").count(),
        reopen_store(store).read("b").count(),
    ) == (2, 3)


def test_overwrite_keeps_previous_snapshot_readable(spark, store):
    store.replace(a=spark.range(2))
    snapshot_df = store.read("a")
    old_paths = store.locations("a")
    store.replace(a=spark.range(5))
    assert (snapshot_df.count(), store.read("a").count()) == (2, 5)
    assert store.superseded() == old_paths


def test_concurrent_writer_that_commits_last_fails(spark, store):
    with pytest.raises(FileExistsError), store.revise() as txn:
        txn.replace("a", spark.range(1))
        reopen_store(store).replace(a=spark.range(2))
    assert reopen_store(store).read("a").count() == 2


def test_overwrites_only_listed_partitions_including_empty_ones(spark, store):
    with store.revise() as txn:
        txn.replace_parts(
            "t", frame(spark, SCHEMA, [("A", 1), ("B", 2), ("C", 3)]), "key", "ABC"
        )
    with store.revise() as txn:
        txn.replace_parts("t", frame(spark, SCHEMA, [("A", 9)]), "key", "AB")
    assert to_multiset(store.read("t")) == to_multiset([("A", 9), ("C", 3)])
    assert to_multiset(store.read("t", ["C"])) == to_multiset([("C", 3)])
    assert store.read("t", ["B"]).dtypes == store.read("t").dtypes


def test_merge_replaces_all_rows_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a folder, with ñ"))
    for rows in ([("a", 1), ("a", 2), ("b", 3), (None, 4)], [("c", 5)]):
        with store.revise() as txn:
            txn.append("t", frame(spark, SCHEMA, rows).coalesce(1))
    for _ in range(2):
        with store.revise() as txn:
            txn.merge(
                "t", frame(spark, SCHEMA, [("a", 7), (None, 8), ("d", 9)]), ["key"]
            )
    assert to_multiset(reopen_store(store).read("t")) == to_multiset(
        [("a", 7), ("b", 3), (None, 8), ("c", 5), ("d", 9)]
    )


@pytest.mark.side_by_side
def test_merge_does_not_rewrite_existing_rows(spark, store):
    store.replace(t=spark.range(0, 40_000, 1, 16).selectExpr("id AS key", "0 AS value"))
    with store.revise() as txn:
        txn.merge(
            "t",
            spark.range(0, 40_000, 400).selectExpr("id AS key", "1 AS value"),
            ["key"],
        )
    assert to_multiset(store.read("t"), "value") == {(0,): 39_900, (1,): 100}
    assert (
        spark.read.parquet(store.folder.locate("t"), recursiveFileLookup=True).count()
        == 40_100
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("history", [0, 20_000])
def test_compaction_bounds_layer_count_and_preserves_data(spark, store, history):
    rng = random.Random(1)
    keys = [None, *map(str, range(12))]
    latest = {str(n): n for n in range(history)}
    totals, log = dict(latest), list(latest.items())
    store.replace(
        **dict.fromkeys(("latest", "totals", "log"), frame(spark, SCHEMA, log))
    )
    base_paths = store.locations("latest")
    for batch_id in range(16):
        deleted_key, *updated_keys = rng.sample(keys, 3)
        updates_df = frame(spark, SCHEMA, [(key, batch_id) for key in updated_keys])
        with store.revise() as txn:
            txn.merge(
                "latest",
                updates_df,
                ["key"],
                frame(spark, "key string", zip([deleted_key, *updated_keys])),
            )
            txn.accumulate("totals", updates_df, ["key"], value="sum(value)")
            txn.append("log", updates_df)
        latest.pop(deleted_key, None)
        for key in updated_keys:
            latest[key], totals[key] = batch_id, totals.get(key, 0) + batch_id
            log.append((key, batch_id))
        assert max(len(store.locations(name)) for name in store.tables) <= 6

    for name, expected in {
        "latest": latest.items(),
        "totals": totals.items(),
        "log": log,
    }.items():
        assert to_multiset(reopen_store(store).read(name)) == to_multiset(expected)
    assert (store.locations("latest")[:1] == base_paths) == (history > 0)


def test_accumulate_aggregates_per_key_across_batches(spark, store):
    for rows in (
        [("a", 1), ("a", 2), (None, 3)],
        [("a", 10), ("b", 20), (None, 30)],
        [],
    ):
        with store.revise() as txn:
            txn.accumulate("t", frame(spark, SCHEMA, rows), ["key"], value="sum(value)")
    assert to_multiset(store.read("t")) == to_multiset(
        [("a", 13), ("b", 20), (None, 33)]
    )


def test_csv_round_trips_special_characters(spark, store):
    texts = [
        'a, "b"',
        " padded ",
        "línea\nnueva",
        "cr\r\nlf",
        "lone\rcr",
        "back\\",
        "#1",
        "",
        "007",
        '"',
    ]
    rows = list(zip(texts, reversed(texts)))
    with store.revise() as txn:
        report_df = frame(spark, "a string, b string", rows).selectExpr(
            "*", "'t' AS _table"
        )
        txn.replace_csv(["t"], report_df.coalesce(1))
    assert to_multiset(store.read("t")) == to_multiset(rows)

    (file,) = Path(store.locations("t")[0]).glob("*.csv")
    assert file.read_bytes().startswith("\ufeffa,b".encode())
    with file.open(encoding="utf-8-sig", newline="") as stream:
        assert to_multiset(csv.reader(stream)) == to_multiset([("a", "b"), *rows])


def test_failed_csv_write_publishes_no_partial_output(spark, store):
    failing_df = spark.range(9).filter("assert_true(id < 8) IS NULL")
    with pytest.raises(PySparkException), store.revise() as txn:
        txn.replace_csv(
            ["t"], failing_df.selectExpr("string(id) AS id", "'t' AS _table")
        )
    assert store.folder.children("") == ["_drafts"]


def test_reading_missing_table_raises(store):
    with pytest.raises(ValueError, match="no table"):
        store.read("absent")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/here"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf=conf))


def test_checkpoint_dir_defaults_to_shared_warehouse():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/house"}
    )
    assert get_checkpoint_folder(session) == "hdfs:/house/tallyport-checkpoints"
