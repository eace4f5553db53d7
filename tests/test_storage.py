"""Tests for scratch storage, incrementally updated tables and object store configuration."""

from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit, raise_error

from lauter.session import scoped_settings
from lauter.sources import formats, stored_table
from lauter.sources.object_store import ObjectStore
from lauter.sources.scratch import materialize, get_checkpoint_dir
from lauter.sources.stored_table import ChangeLog, StoredTable
from lauter.sources.tables import create_small_df
from tests.support import get_file_mtimes


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in unquote(file) for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_scoped_settings_preserve_user_config_and_revert_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with scoped_settings(spark, {unset_key: "3", configured_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("3", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_partition_directory_names_match_spark(spark, tmp_path):
    values = [
        None,
        "007",
        "é 🍺",
        *("".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 97)),
    ]
    df = create_small_df(spark, enumerate(values), "n int, key string")
    formats.write_partitioned(df, str(tmp_path), ["key"])
    assert {path.name for path in tmp_path.glob("key=*")} == {
        formats.partition_folder({"key": v}) for v in values
    }
    assert dict(
        formats.read_partitioned(spark, str(tmp_path), df.schema).collect()
    ) == dict(enumerate(values))


def test_stored_table_supports_self_overwrite_and_survives_failed_writes(spark, lake):
    table = StoredTable(lake, "current", "id long")
    table.write(spark.range(3))
    for first_id in (0, 10, 20):
        with pytest.raises(Exception, match="executor lost"):
            table.write(
                table.read().select(
                    raise_error(lit("executor lost")).cast("long").alias("id")
                )
            )
        reopened = StoredTable(lake, "current", "id long")
        assert sorted(row.id for row in reopened.read().collect()) == [
            first_id,
            first_id + 1,
            first_id + 2,
        ]
        table.write(table.read().selectExpr("id + 10 AS id"))


def test_apply_batch_is_idempotent(spark, lake):
    table = StoredTable(lake, "current", "id long")
    for batch_id in (0, 0, 1, 2, 2, 2, 3):
        table.apply_batch(batch_id, spark.range(batch_id, batch_id + 1).union)
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch_id + 1)
        )


def test_change_log_append_writes_only_batch_rows(spark, lake):
    table = ChangeLog(lake, "current", "key long, version int", ["key"], rank="version")
    table.append(spark.range(200_000).selectExpr("id AS key", "5 AS version"), 0)
    mtimes_before = get_file_mtimes(lake.path("current"))
    updates_df = spark.range(100).selectExpr(
        "id * 2000 AS key", "int(id % 2 * 9) AS version"
    )
    table.append(updates_df, 1)

    mtimes_after = get_file_mtimes(lake.path("current"))
    assert mtimes_before.items() <= mtimes_after.items()
    new_files = (
        str(file)
        for file in mtimes_after.keys() - mtimes_before
        if file.suffix == ".parquet"
    )
    assert spark.read.parquet(*new_files).count() == 100
    assert dict(table.read().groupBy("version").count().collect()) == {
        5: 199_950,
        9: 50,
    }
    table.append(updates_df, 1)
    assert get_file_mtimes(lake.path("current")) == mtimes_after


def test_change_log_compacts_small_batches_and_survives_failed_appends(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(stored_table, "BATCHES_PER_MERGE", 2)
    schema = "key int, version int"
    table = ChangeLog(lake, "current", schema, ["key"], rank="version")
    expected = {}
    for batch_id in range(6):
        changes_df = create_small_df(spark, [(batch_id % 3, batch_id)], schema)
        with pytest.raises(Exception, match="executor lost"):
            table.append(
                changes_df.withColumn(
                    "version", raise_error(lit("executor lost")).cast("int")
                ),
                batch_id,
            )
        assert sorted(table.read().collect()) == sorted(expected.items())
        table.append(changes_df, batch_id)
        expected[batch_id % 3] = batch_id
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert sum("batches-of" in file for file in table.read().inputFiles()) == 2


def test_object_store_settings_are_bucket_scoped_and_repr_hides_credentials():
    # These are dummy credentials.
    store = ObjectStore("lake", "http://store.invalid:9000", "some-key", "some-secret")
    assert store.settings() == {
        "fs.s3a.bucket.lake.endpoint": "http://store.invalid:9000",
        "fs.s3a.bucket.lake.path.style.access": "true",
        "fs.s3a.bucket.lake.connection.ssl.enabled": "false",
        "fs.s3a.bucket.lake.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "fs.s3a.bucket.lake.access.key": "some-key",
        "fs.s3a.bucket.lake.secret.key": "some-secret",
    }
    assert "some-" not in repr(store)
    assert (
        ObjectStore("lake", "store.invalid").settings()[
            "fs.s3a.bucket.lake.connection.ssl.enabled"
        ]
        == "true"
    )
    with pytest.raises(ValueError, match="both"):
        ObjectStore("lake", "store.invalid", access_key="some-key")
