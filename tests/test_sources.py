from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.schema import NUTRIENTS, MissingColumnsError
from larder.sources.parquet import ObjectStore, load_dataset, load_parquet
from larder.sources.raw_files import RawFiles, export_raw_files
from larder.sources.sinks import write_csv_report, write_table
from larder.sources.tables import create_local_df
from larder.workspace import materialize, scratch_scope, shared_root
from tests.builders import NAN, food, create_foods_df
from tests.compare import assert_same_rows


def put(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_load_parquet_ignores_subdirectories_and_unions_by_name(spark, tmp_path):
    input_dir = tmp_path / "raw [v2] 100%"
    put(input_dir / "old.parquet", x=[1, 1], only_old=["a", "a"])
    put(input_dir / "new one.parquet", y=[NAN], x=[2.5])
    put(input_dir / "nested" / "deep.parquet", x=[99.0])
    put(input_dir / "dataset.parquet" / "part.parquet", x=[98.0])
    (input_dir / "notes.txt").write_text("not a table")
    loaded_df = load_parquet(spark, str(input_dir))
    assert dict(loaded_df.dtypes) == {
        "x": "double",
        "y": "double",
        "only_old": "string",
    }
    assert_same_rows(
        loaded_df.select("x", "y", "only_old"),
        [(1.0, None, "a"), (1.0, None, "a"), (2.5, NAN, None)],
    )
    assert load_parquet(spark, str(input_dir / "old.parquet")).count() == 2


@pytest.mark.parametrize("load", [load_parquet, load_dataset, RawFiles])
def test_empty_or_missing_path_raises(spark, tmp_path, load):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            load(spark, str(path))


def test_object_store_resolves_s3a_uris():
    store = ObjectStore(bucket="example-bucket")
    assert store.region == "us-east-1"
    assert store.uri("s3://other/raw") == "s3a://other/raw"
    assert store.uri("example-bucket/raw") == "s3a://example-bucket/raw"
    assert not store.holds("/data/example-bucket") and not ObjectStore().holds(
        "example-bucket/raw"
    )


def test_raw_files_reads_only_year_and_country_partitions(spark, tmp_path):
    root = tmp_path / "raw"
    export_raw_files(
        create_foods_df(spark, [food(1.0), food(2.0), food(3.0, file=2)]),
        str(root),
        str(tmp_path / "staging"),
    )
    assert sorted(
        path.name for path in root.glob("year=2021/country=fr/*.parquet")
    ) == ["1.parquet", "2.parquet"]
    put(
        root / "year2019" / "country_de" / "whole numbers.parquet",
        **dict.fromkeys(NUTRIENTS, [4])
    )
    for ignored_dir in (
        "",
        "year=2021",
        "year=2021/country=fr/old",
        "backup/country=fr",
    ):
        put(root / ignored_dir / "stray.parquet", other=[1])
    files = RawFiles(spark, str(root))
    assert len(files) == 3
    assert_same_rows(files.read().select("fat_100g"), zip([1.0, 2.0, 3.0, 4.0]))

    put(
        root / "year=2021" / "country=fr" / "3.parquet",
        **dict.fromkeys(NUTRIENTS[:-1], [1.0])
    )
    with pytest.raises(MissingColumnsError, match=NUTRIENTS[-1]):
        RawFiles(spark, str(root)).read()


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    for rows in ([("fr", 1), ("de", 2)], [("null", 3)], []):
        stored_df = write_table(
            create_local_df(spark, rows, "country string, x int"),
            str(tmp_path / "table"),
            ["country"],
        )
        assert_same_rows(stored_df, rows)


def test_write_csv_report_writes_single_sorted_file(spark, tmp_path):
    rows = [("b", 2), (' a, "quoted"', 1), ("c", 3)]
    report_df = create_local_df(spark, rows, "name string, place int").repartition(3)
    assert_same_rows(
        write_csv_report(
            report_df, str(tmp_path / "report"), ["place"], report_df.columns
        ),
        rows,
    )
    (csv_file,) = (tmp_path / "report").glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "name,place",
        '" a, ""quoted""",1',
        "b,2",
        "c,3",
    ]


def test_scratch_scope_deletes_materialized_tables_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        assert materialize(spark.range(3), "scoped").count() == 3
        assert len(list(checkpoint_dir.glob("scoped-*"))) == 1
    assert not list(checkpoint_dir.glob("scoped-*"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    with pytest.warns(UserWarning, match="mounted on every executor"):
        shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "file:///scratch"}
            )
        )
