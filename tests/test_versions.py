import pytest
from pyspark.sql import functions as F

from lapseguard.migration.versions import load_submission_export, submission_history
from tests.building import day, submission, make_table_df
from tests.comparing import recorded_writes, count_file_scans, values


def test_history_tracks_updates_deletes_reinserts_and_new_columns(spark, output):
    def load_export(day_offset, rows, **extra_columns):
        export = make_table_df(spark, "irb_submissions", rows).withColumns(
            extra_columns
        )
        return load_submission_export(
            spark, {"irb_submissions": export}, output, day(day_offset)
        )

    first = submission(1, "A", None, 9)
    second = submission(2, "B", "R", 9)
    updated = first | {"regbody": "R", "expiry_date": None}
    load_export(0, [first, second])
    load_export(1, [updated])
    for _ in range(2):
        versions = load_export(
            2, [second, updated], shelf=F.when(F.col("submission_id") == 2, 7)
        )
    columns = [
        "submission_id",
        "valid_from",
        "valid_to",
        "ended_by",
        "changed_columns",
        "shelf",
    ]
    assert values(versions, *columns) == [
        (1, day(0), day(1), "changed", None, None),
        (1, day(1), None, None, "expiry_date,regbody", None),
        (2, day(0), day(1), "removed", None, None),
        (2, day(2), None, None, None, 7),
    ]
    with pytest.raises(ValueError, match="already holds"):
        load_export(1, [first])


def test_initial_load_scans_once_without_intermediate_copy(spark, tables, output):
    source = tables(irb_submissions=[submission(1, "A", "R", 9)])
    with recorded_writes() as writes:
        load_submission_export(spark, source, output, day(0))
    assert all(output in path for path in writes)
    assert count_file_scans("/", *writes.values()) == 1


def test_diff_materializes_unchanged_submission_once(spark, tables, output):
    unchanged = submission(1, "Unchanged", "R", 9)
    to_update = submission(2, "B", "R", 9)
    later_rows = [unchanged, to_update | {"regbody": "S"}]
    source = tables(
        irb_submissions=[unchanged, to_update], irb_submissions_later=later_rows
    )
    with recorded_writes() as writes:
        submission_history(spark, source, output)
    (diff_path,) = [path for path in writes if output not in path]
    assert str(spark.read.parquet(diff_path).collect()).count("Unchanged") == 1


def test_history_handles_null_ids_duplicate_ids_and_empty_export(spark, output):
    def load_export(day_offset, rows):
        export = {"irb_submissions": make_table_df(spark, "irb_submissions", rows)}
        versions = load_submission_export(spark, export, output, day(day_offset))
        return values(
            versions, "submission_id", "regbody", "valid_from", "valid_to", "ended_by"
        )

    # These synthetic rows are intentionally invalid.
    null_id_row = submission(None, "A", "R", 9)
    duplicate_id_row = submission(1, None, "R", None)
    load_export(0, [null_id_row, duplicate_id_row, duplicate_id_row | {"regbody": "S"}])
    load_export(1, [null_id_row, duplicate_id_row])
    assert load_export(2, []) == [
        (None, "R", day(0), day(1), "removed"),
        (None, "R", day(1), day(2), "removed"),
        (1, "R", day(0), day(2), "removed"),
        (1, "R", day(1), day(2), "removed"),
        (1, "S", day(0), day(1), "changed"),
    ]
