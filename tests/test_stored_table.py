"""Tests for atomic table updates, lossless round trips and file retention."""

import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal
from vendaval import schemas
from vendaval.runtime import scratch
from vendaval.runtime.session import create_local_dataframe, run_concurrently
from vendaval.sources.stored_table import StoredTable, Version
from vendaval.sources.table_folder import WRITE_OPTIONS, TableFolder

KEY_PART_SCHEMA = schemas.struct(key=schemas.LONG, part=schemas.INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key long, part int")


def test_table_lifecycle(spark, tmp_path, pairs):
    table = StoredTable(spark, tmp_path / "odd [name] 100%", KEY_PART_SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create()
    assert table.read().schema == KEY_PART_SCHEMA and table.read().isEmpty()

    table.append(pairs((1, 1)), batch=4)
    table.append(pairs((2, 2)))
    table.create()
    assert table.includes(4) and not table.includes(5)
    snapshot_df = table.read()
    table.replace(pairs((3, 3)))
    assert_rows_equal(snapshot_df, [(1, 1), (2, 2)])
    assert_rows_equal(StoredTable(spark, table.path).read(), [(3, 3)])
    assert len(table.superseded()) == 1

    table.publish(Version())
    assert not table.exists() and len(table.superseded()) == 2


def test_batch_append_adds_no_metadata(spark, tmp_path, pairs):
    table = StoredTable(spark, tmp_path, KEY_PART_SCHEMA)
    pointers = set()
    for key in range(3):
        table.append(pairs((key, 1)), batch=key)
        pointers.add((tmp_path / "current.json").read_text())
    with pytest.raises(FileExistsError):
        table.append(pairs((9, 9)), batch=1)
    assert len(pointers) == 1
    assert {path.name for path in tmp_path.iterdir()} == {"current.json", "data"}
    assert_rows_equal(table.read(), [(0, 1), (1, 1), (2, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, tmp_path, KEY_PART_SCHEMA)
    table.replace(pairs((1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS key")
        )
    table.draft(pairs((2, 2)))
    assert_rows_equal(table.read(), [(1, 1)])


def test_table_supports_hadoop_file_systems(spark, tmp_path, pairs):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    table = StoredTable(spark, "viewfs://far/in/pairs", KEY_PART_SCHEMA)
    table.replace(pairs((1, 1)))
    table.replace(pairs((2, 2)))
    table.append(pairs((3, 3)))
    assert_rows_equal(table.read(), [(2, 2), (3, 3)])


def test_overwrites_only_given_partitions(spark, tmp_path, pairs):
    table = StoredTable(spark, tmp_path, KEY_PART_SCHEMA, partition_by={"part": "part"})
    table.replace(pairs((1, 1), (2, 1), (3, 11), (4, None)))
    original_files = set(table.read().inputFiles())
    table.replace_partitions(table.draft(pairs((5, 1), (6, 2))))
    table.replace_partitions(table.draft(pairs()))
    assert_rows_equal(table.read(), [(5, 1), (6, 2), (3, 11), (4, None)])
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_table_directory_is_relocatable(spark, tmp_path, pairs):
    StoredTable(spark, tmp_path / "old", KEY_PART_SCHEMA).replace(pairs((1, 1)))
    shutil.copytree(tmp_path / "old", tmp_path / "new")
    relocated_df = StoredTable(spark, tmp_path / "new").read()
    assert_rows_equal(relocated_df, [(1, 1)])
    assert all("/new/" in path for path in relocated_df.inputFiles())


def test_export_writes_plain_csv_and_respects_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(WRITE_OPTIONS["csv"], "maxRecordsPerFile", 4)
    folder = TableFolder(spark, tmp_path, "csv")
    for num_rows in (20, 15):
        folder.save({"numbers": spark.range(num_rows, numPartitions=1)})
    exported_df = spark.read.csv(
        str(tmp_path / "numbers.csv"), header=True, recursiveFileLookup=True
    )
    assert_rows_equal(exported_df, zip(map(str, range(15))))
    assert len(exported_df.inputFiles()) == 4 and len(folder.superseded()) == 1


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        "🌻",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "NA",
        "null",
        "0",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)),
    ]
    dates = [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2017, 10, 15),
        date(9999, 12, 31),
    ]
    timestamps = [None, datetime(2017, 10, 15, 0, 30), datetime(999, 1, 2, 3, 4, 5)]
    rows = [
        (
            text,
            rng.choice(texts),
            rng.choice(dates),
            rng.choice(timestamps),
            rng.random() * 1e9,
        )
        for text in texts
    ]
    schema = "a string, b string, day date, moment timestamp_ntz, x double"
    source_df = create_local_dataframe(spark, rows, schema).selectExpr("*", "a AS last")
    folder = TableFolder(spark, tmp_path, "csv")
    for _ in range(2):
        folder.save({"full": source_df, "none": source_df.limit(0)})
    assert sorted(map(tuple, folder.read("full").collect()), key=repr) == sorted(
        [(*row, row[0]) for row in rows], key=repr
    )
    assert (
        folder.read("none").dtypes == source_df.dtypes and folder.read("none").isEmpty()
    )
    (part_file,) = Path(folder.location("none")).glob("*.csv")
    assert part_file.read_text() == "a,b,day,moment,x,last\n"


def test_reads_external_csv_with_declared_schema(spark, tmp_path):
    (tmp_path / "dim_category.csv").write_bytes(
        b"category_key,categoria,setor\r\n1,007,\r\n"
    )
    result_df = TableFolder(spark, tmp_path, "csv").read(
        "dim_category", schemas.DIM_CATEGORY
    )
    assert_rows_equal(result_df, [(1, "007", None)])


def test_scratch_tables_use_shared_folder_and_preserve_existing_files(
    spark, tmp_path, settings
):
    (tmp_path / "theirs").write_text("kept")
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings({scratch.SHARED_FOLDER_SETTING: str(tmp_path)}), scratch.scope(
            spark
        ):
            (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(5)))
            assert df.count() == 5 and all(
                str(tmp_path) in path for path in df.inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
