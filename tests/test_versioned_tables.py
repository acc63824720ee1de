from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from airledger.errors import ConcurrentWriteError
from airledger.schemas import DATE, INT, columns
from airledger.session import create_local_df, materialize, scratch_folder
from airledger.sources.versioned import Partition, Table

SCHEMA = columns(day=DATE, value=INT)
JANUARY, FEBRUARY, MARCH = (date(2006, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return create_local_df(
            spark, [(month.replace(day=28), value) for month, value in pairs], SCHEMA
        )

    return make_df


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: Table(spark, tmp_path / "table", SCHEMA, "day")


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_replace_months_leaves_other_partitions_untouched(opened, rows):
    table = opened()
    table.append(rows((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
    march_files = table.read([MARCH]).inputFiles()
    table.replace_months(rows((JANUARY, 10)), [JANUARY, FEBRUARY])
    assert values(opened().read()) == [3, 10]
    assert opened().read([MARCH]).inputFiles() == march_files
    assert len(march_files) == 1


def test_replace_months_hides_external_rows_without_modifying_files(
    spark, opened, rows, tmp_path
):
    rows((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)).write.parquet(
        str(tmp_path / "source")
    )
    table = opened()
    table.create([Partition(str(tmp_path / "source"))])
    table.replace_months(rows((JANUARY, 10)), [JANUARY])
    table.replace_months(rows(), [MARCH])
    table.create()
    assert values(opened().read()) == [2, 10]
    assert values(opened().read([JANUARY, MARCH])) == [10]
    assert values(spark.read.parquet(str(tmp_path / "source"))) == [1, 2, 3]


def test_table_reports_months_changed_since_version(opened, rows, tmp_path):
    rows((JANUARY, 1), (FEBRUARY, 2)).write.parquet(str(tmp_path / "source"))
    table = opened()
    table.create([Partition(str(tmp_path / "source"))])
    table.replace_months(rows(), [FEBRUARY])
    table.append(rows((MARCH, 3)))
    changed_months = [table.months_changed_since(version) for version in range(4)]
    assert changed_months == [None, [FEBRUARY, MARCH], [MARCH], []]
    table.replace(table.read())
    assert table.months_changed_since(3) is None


def test_failed_write_leaves_table_unchanged(opened, rows):
    opened().append(rows((JANUARY, 1)))
    failing_df = rows((JANUARY, 2), (JANUARY, 3)).repartition(2)
    error_expr = "if(value = 3, raise_error('made-up failure'), value) AS value"
    failing_df = failing_df.selectExpr("day", error_expr)
    with pytest.raises(Exception, match="made-up failure|TASK_WRITE_FAILED"):
        opened().replace(failing_df)
    with pytest.raises(ValueError, match="outside the months"):
        opened().replace_months(rows((FEBRUARY, 2)), [JANUARY])
    assert values(opened().read()) == [1]


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(opened, rows):
    opened().append(rows((JANUARY, 1)))
    stale_table = opened()
    opened().replace(rows((JANUARY, 2)), mark={"batch": 7})
    assert values(stale_table.read()) == [1]
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(rows((JANUARY, 3)))
    assert (values(opened().read()), opened().marks) == ([2], {"batch": 7})


def test_empty_append_does_not_create_version(opened, rows):
    assert opened().append(rows()).count == 0
    assert not opened().exists


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        str(Path(checkpoint_dir)) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
