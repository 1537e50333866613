import shutil
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lapseguard.logs.text_files import read_log_files
from lapseguard.reminders.previews import DUE_CONTACTS_SCHEMA, due_contact_scan
from lapseguard.schemas import DATE, TEXT, build_schema
from lapseguard.session import run_concurrently, create_literal_df
from lapseguard.sources import files
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.readers import (
    JdbcSource,
    JdbcPartitioning,
    SchemaMismatch,
    open_source,
    scan_table,
)
from lapseguard.sources.scratch import materialize, get_scratch_root, short_lived_tables
from lapseguard.sources.snapshots import Snapshots
from tests.building import TODAY, day, make_df, make_investigator, make_table_df
from tests.comparing import to_row_multiset, values

ENTRY_SCHEMA = build_schema(id=TEXT, as_of=DATE)


@pytest.fixture
def investigators(spark):
    rows = [make_investigator(1, "One", "i1@example.org", 3, flags=1)]
    return make_table_df(spark, "investigators", rows)


@pytest.fixture
def ledger(spark, output):
    return Ledger(spark, output, ENTRY_SCHEMA, "id")


def entries(spark, *rows):
    return make_df(spark, "id string, as_of date", rows)


def test_all_missing_and_mistyped_columns_are_reported(spark, investigators):
    invalid_df = investigators.drop("name").withColumn("apl_expiry_date", F.lit("soon"))
    expected_error = "name is missing; apl_expiry_date is string, not date"
    with pytest.raises(SchemaMismatch, match=expected_error):
        scan_table(spark, {"investigators": invalid_df}, "investigators")


def test_database_types_are_cast_and_extra_columns_preserved(spark, investigators):
    source_df = investigators.withColumns(
        {
            "investigator_id": F.col("investigator_id").cast("int"),
            "apl_60_day_sent": F.lit(True),
            "apl_expiry_date": F.lit(f"{day(3)} 23:00:00").cast("timestamp_ntz"),
            "phone": F.lit("none"),
        }
    )
    actual = scan_table(spark, {"investigators": source_df}, "investigators")
    expected = investigators.withColumn("phone", F.lit("none"))
    assert (actual.dtypes, actual.collect()) == (expected.dtypes, expected.collect())


def test_query_returns_same_rows_from_catalog_and_file_sources(spark, awkward_data):
    spark.sql("CREATE DATABASE office")
    for name in ("irb_submissions", "projectemails"):
        scan_table(spark, awkward_data, name).write.format("orc").saveAsTable(
            f"office.{name}"
        )
    catalog_rows = to_row_multiset(due_contact_scan(spark, "catalog:office"))
    assert catalog_rows
    assert catalog_rows == to_row_multiset(due_contact_scan(spark, awkward_data))


def test_jdbc_source_pushes_down_query_and_partitions_read(spark):
    session = MagicMock()
    session.read.load.return_value = create_literal_df(spark, [], DUE_CONTACTS_SCHEMA)
    splits = {"query_result": JdbcPartitioning("expiry_date", day(-900), TODAY, 16)}
    due_contact_scan(
        spark, JdbcSource(session, "jdbc:made-up://db.example.org", splits=splits)
    )
    options = session.read.load.call_args.kwargs
    assert "FROM irb_submissions s JOIN projectemails c" in options["dbtable"]
    assert f"CAST('{day(61)}' AS DATE)" in options["dbtable"]
    assert (options["format"], options["numPartitions"]) == ("jdbc", "16")
    assert (options["partitionColumn"], options["upperBound"]) == (
        "expiry_date",
        str(TODAY),
    )


def test_create_does_not_overwrite_existing_table(spark, output):
    spark.sql("CREATE DATABASE results")
    for location in (output, "catalog:results"):
        target = open_source(spark, location)
        target.create("numbers", spark.range(2))
        with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
            target.create("numbers", spark.range(9))
        assert values(target.table("numbers"), "id") == [0, 1]


def test_text_logs_preserve_line_numbers_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    contents = {
        "desk/long.log": [f"line é {n}" * (n % 3) for n in range(900)],
        "short.log": ["x"],
    }
    (tmp_path / "desk").mkdir()
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    assert to_row_multiset(read_log_files(spark, str(tmp_path))) == to_row_multiset(
        (f"file:{tmp_path / name}", line_number, line)
        for name, lines in contents.items()
        for line_number, line in enumerate(lines, 1)
    )


def test_staged_tables_are_isolated_and_old_snapshots_stay_readable(spark, output):
    writer = Snapshots(spark, output)
    writer.store({"a": spark.range(1), "b": spark.range(2)})
    staged = writer.stage("a", spark.range(5))
    assert Snapshots(spark, output).table("a").count() == 1
    writer.publish(replaced={"a": staged}, extended={"b": staged})
    latest = Snapshots(spark, output)
    first = Snapshots(spark, output, version=1)
    assert [latest.table(name).count() for name in "ab"] == [5, 7]
    assert [first.table(name).count() for name in "ab"] == [1, 2]


def test_copied_snapshot_store_reads_its_own_files(spark, tmp_path):
    Snapshots(spark, str(tmp_path / "original")).store_table("a", spark.range(3))
    shutil.copytree(tmp_path / "original", tmp_path / "backup")
    backup_df = Snapshots(spark, str(tmp_path / "backup")).table("a")
    assert backup_df.count() == 3
    assert all("/backup/" in path for path in backup_df.inputFiles())


def test_conflicting_snapshot_commit_is_rejected(spark, output):
    first_writer = Snapshots(spark, output)
    stale_writer = Snapshots(spark, output)
    first_writer.store_table("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.store_table("a", spark.range(2))
    assert Snapshots(spark, output).table("a").count() == 1


def test_ledger_skips_existing_keys_and_prunes_date_partitions(spark, ledger):
    ledger.append_new(entries(spark, ("a", day(0)), ("b", day(1))))
    ledger.append_new(entries(spark, ("b", day(1)), ("c", day(1))), [day(1)])
    assert values(ledger.read(), "id") == ["a", "b", "c"]
    assert all(
        f"as_of={day(1)}" in path for path in ledger.read([day(1), day(2)]).inputFiles()
    )


def test_ledger_does_not_commit_orphaned_task_output(spark, ledger, output):
    df = entries(spark, ("a", TODAY))
    orphaned_task_dir = f"{output}/_temporary/0/task_202501010800_0001_m_000000"
    df.drop("as_of").write.parquet(f"{orphaned_task_dir}/as_of={TODAY}/append=killed")
    ledger.append_new(df)
    assert values(ledger.read(), "id") == ["a"]


def test_ledger_supports_concurrent_appends_to_one_partition(spark, ledger):
    ids = list("abcdefgh")
    run_concurrently(
        spark, lambda key: ledger.append_new(entries(spark, (key, TODAY)), [TODAY]), ids
    )
    assert values(ledger.read(), "id") == ids


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def make_session_without_shared_folder(master):
    session = MagicMock()
    context = session.sparkContext
    session.conf.get.return_value = context.getCheckpointDir.return_value = None
    context.master = master
    context.setCheckpointDir = lambda path: setattr(
        context, "getCheckpointDir", lambda: path
    )
    return session


def test_local_mode_reuses_one_temporary_scratch_dir():
    session = make_session_without_shared_folder("local[4]")
    assert get_scratch_root(session) == get_scratch_root(session)
    assert Path(get_scratch_root(session)).parent.is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_without_shared_folder(master))


def test_short_lived_tables_cleans_up_only_its_own_intermediates(spark):
    existing_df = materialize(spark.range(1))
    with short_lived_tables(spark) as retain:
        temp_df = materialize(existing_df.union(existing_df))
        result = retain(temp_df.union(existing_df))
        temp_files = temp_df.inputFiles()
    assert (existing_df.count(), result.count()) == (1, 3)
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
