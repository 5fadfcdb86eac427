"""Tests for source table reads, CSV export ingestion, and output storage."""

import uuid
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators import maintained
from larder.plans import customers, customers_sql, demand, demand_sql
from larder.session import run_concurrently
from larder.sources import exports, folders
from larder.sources.keyed_table import KeyedTable
from larder.sources.schemas import SCHEMAS, MissingColumnError, to_ddl
from larder.sources.tables import Tables
from larder.sources.versions import VersionedFolder, publish, read_published
from tests.comparing import assert_results_equal, run_sql, to_sorted_tuples
from tests.made_up import make_arrow_table


class TestTables:
    def test_missing_column_raises(self, spark, tmp_path):
        pq.write_table(
            make_arrow_table("places", []).drop("latitude"), tmp_path / "places.parquet"
        )
        with pytest.raises(
            MissingColumnError, match="places lacks the column.* latitude"
        ):
            Tables(spark, str(tmp_path)).read("places")

    def test_missing_table_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="food_orders"):
            Tables(spark, str(tmp_path)).read("food_orders")

    def test_conforms_column_names_and_types_to_schema(self, spark, tmp_path):
        schema = "id string, title string, price int, currencyCode string, availableTime string"
        df = spark.createDataFrame([("7", "Tea", 2, "EUR", None)], schema)
        df.withColumn("note", F.lit("unused")).write.orc(
            str(tmp_path / "catalog_items.orc")
        )
        catalog = Tables(spark, str(tmp_path)).catalog
        assert catalog.columns == [
            "id",
            "title",
            "price",
            "currencycode",
            "availabletime",
        ]
        assert to_sorted_tuples(catalog) == [(7, "Tea", 2.0, "EUR", None)]

    def test_nulls_and_logs_invalid_numbers_but_keeps_string_item_ids(
        self, spark, tmp_path, caplog
    ):
        rows = [("sku-1", "Tea", "2.5", None, None), ("07", "Pie", "n/a", None, None)]
        for table, records in ("catalog_items", rows), ("user_events", []):
            df = spark.createDataFrame(
                records, to_ddl(dict.fromkeys(SCHEMAS[table], "string"))
            )
            df.write.parquet(str(tmp_path / f"{table}.parquet"))
        actual = Tables(spark, str(tmp_path)).catalog.select("id", "price")
        assert to_sorted_tuples(actual) == [("07", None), ("sku-1", 2.5)]
        assert "catalog_items count as null: {'price': 1}" in caplog.text

    def test_reads_tables_from_catalog(self, spark, small):
        namespace = f"shop_{uuid.uuid4().hex}"
        spark.sql(f"CREATE NAMESPACE {namespace}")
        for table in exports.ORDER_TABLES:
            Tables(spark, small).read(table).write.saveAsTable(f"{namespace}.{table}")
        expected = run_sql(demand_sql.WEEKLY_DEMAND, small)
        assert_results_equal(
            demand.weekly_demand(spark, f"catalog:{namespace}"), expected
        )


class TestExports:
    HEADERS = {
        "places": "id,title,latitude,longitude,note",
        "food_orders": "id,created,place_id,status,note",
        "order_items": "status,id,created,title,item_id,order_id,note",
    }

    def write(self, folder, line_end="\n", **lines_by_table):
        folder.mkdir()
        for table, header in self.HEADERS.items():
            text = line_end.join(lines_by_table.get(table, [header])) + line_end
            (folder / f"{table}.csv").write_bytes(text.encode())
        return str(folder)

    def test_csv_round_trip_preserves_values(self, spark, messy, tmp_path):
        for table in exports.ORDER_TABLES:
            df = Tables(spark, messy).read(table, keep_extra=True).repartition(2)
            df.write.options(**exports.CSV_DIALECT).csv(str(tmp_path / f"{table}.csv"))
        output_path = str(tmp_path / "loaded")
        for _ in range(2):
            lines = exports.load_order_exports(spark, str(tmp_path), output_path)
        assert dict(lines.dtypes)["created"] == "timestamp"
        for table in exports.ORDER_TABLES:
            loaded_df = Tables(spark, output_path).read(table, keep_extra=True)
            assert_results_equal(loaded_df, Tables(spark, messy).read(table))

    def test_customer_jobs_can_read_loaded_purchases(self, spark, messy, tmp_path):
        for table in exports.PURCHASE_TABLES:
            df = Tables(spark, messy).read(table)
            df.write.options(**exports.CSV_DIALECT).csv(str(tmp_path / f"{table}.csv"))
        output_path = str(tmp_path / "loaded")
        events = exports.load_purchase_exports(spark, str(tmp_path), output_path)
        assert_results_equal(events, Tables(spark, messy).events)
        expected = run_sql(customers_sql.ITEM_DETAILS, messy)
        assert_results_equal(customers.item_details(spark, output_path), expected)

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_quarantines_malformed_records(self, spark, tmp_path, caplog, line_end):
        # Deliberately malformed synthetic records: non-numeric id, too few fields, too many fields.
        malformed = ["Open,two,5,Tea,1,1,", "Open,3", "Open,4,5,Tea,1,1,note,more"]
        lines = [self.HEADERS["order_items"], '"",1,,Tea,7,8,', *malformed]
        source = self.write(tmp_path / "in", line_end, order_items=lines)
        loaded_df = exports.load_order_exports(spark, source, str(tmp_path))
        assert to_sorted_tuples(loaded_df) == [(1, None, "Tea", 7, 8, "")]
        rejected_df = read_published(spark, str(tmp_path / "order_items_rejected"))
        assert {row.record.strip() for row in rejected_df.collect()} == set(malformed)
        assert "3 record(s) of order_items" in caplog.text

    def test_missing_column_raises_before_any_write(self, spark, tmp_path):
        source = self.write(
            tmp_path / "in", order_items=["id,created,title,item_id,status"]
        )
        with pytest.raises(MissingColumnError, match="order_id"):
            exports.load_order_exports(spark, source, str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()


class TestScratchSpace:
    def session(self, master):
        state = {}
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: state.get("folder"),
            setCheckpointDir=lambda folder: state.update(folder=folder),
        )
        return SimpleNamespace(sparkContext=context, conf={})

    def test_writes_scratch_tables_to_shared_folder(self, spark):
        (file,) = folders.materialized(spark.range(3).coalesce(1)).inputFiles()
        assert folders.get_shared_folder(spark).removeprefix("file:") in file

    def test_scope_cleans_up_only_its_own_tables(self, spark):
        def create_scratch_file():
            return folders.materialized(spark.range(1)).inputFiles()[0]

        before = create_scratch_file()
        with folders.scratch_scope(spark):
            scoped = [
                create_scratch_file(),
                *run_concurrently(spark, create_scratch_file),
            ]
        exists = [
            folders.exists(spark, file)
            for file in (before, *scoped, create_scratch_file())
        ]
        assert exists == [True, False, False, True]

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            folders.get_shared_folder(self.session(master))

    def test_local_session_defaults_to_temp_dir(self, tmp_path, monkeypatch):
        monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
        assert (
            Path(folders.get_shared_folder(self.session("local[2]"))).parent == tmp_path
        )


class TestVersions:
    def test_reader_keeps_snapshot_after_new_version_is_published(
        self, spark, tmp_path
    ):
        snapshot = publish(spark.range(3), str(tmp_path))
        publish(spark.range(5), str(tmp_path))
        assert (snapshot.count(), read_published(spark, str(tmp_path)).count()) == (
            3,
            5,
        )

    def test_uncommitted_write_is_not_visible(self, spark, tmp_path):
        publish(spark.range(3), str(tmp_path))
        (tmp_path / "notes.txt").write_text("left here by someone else")
        folder = VersionedFolder(spark, str(tmp_path))
        with pytest.raises(InterruptedError), folder.new_version() as path:
            spark.range(9).write.parquet(path)
            raise InterruptedError
        assert read_published(spark, str(tmp_path)).count() == 3
        publish(spark.range(4), str(tmp_path))
        assert read_published(spark, str(tmp_path)).count() == 4
        assert (tmp_path / "notes.txt").exists()


class TestKeyedTable:
    def test_merge_is_idempotent_across_compactions(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_pieces=2)
        states = [{}]
        for batch_id, keys in enumerate([[1, 2], [2, 3], [2], [1, 4], [], [2, 5]]):
            df = (
                spark.range(9)
                .filter(F.col("id").isin(keys))
                .selectExpr("id AS key", "1L AS n")
            )
            for _ in range(2):
                table.merge(df, batch_id, [F.sum("n").alias("n")])
            states.append(
                states[-1] | {key: states[-1].get(key, 0) + 1 for key in keys}
            )
        for batch_id, state in enumerate(states[1:]):
            assert to_sorted_tuples(table.read(after_batch=batch_id)) == sorted(
                state.items()
            )

    def test_merge_io_scales_with_changed_rows_not_table_history(self, spark, tmp_path):
        def open_table():
            return KeyedTable(
                spark, str(tmp_path), ["key"], F.col("key") % 2, max_pieces=4
            )

        def make_counts(*bounds):
            return spark.range(*bounds, numPartitions=1).selectExpr(
                "id AS key", "1L AS n"
            )

        open_table().upsert(make_counts(0, 200_000), 0)
        (untouched_file,) = tmp_path.glob("*/partition=1/*.parquet")
        original_bytes = untouched_file.read_bytes()
        # Corrupt the file so that any read of this partition would fail.
        untouched_file.write_bytes(b"not parquet")
        for batch_id in range(1, 41):
            open_table().merge(
                make_counts(0, 2 * batch_id, 2), batch_id, [F.sum("n").alias("n")]
            )

        assert len(open_table().find(make_counts(0, 1).select("key")).inputFiles()) <= 4
        file_sizes = [
            file.stat().st_size for file in tmp_path.glob("*/partition=*/*.parquet")
        ]
        assert (
            len(file_sizes) == 42 and sorted(file_sizes)[-3] < len(original_bytes) / 50
        )
        untouched_file.write_bytes(original_bytes)
        expected = {2 * n: 41 - n for n in range(40)}
        assert dict(to_sorted_tuples(open_table().read().filter("n > 1"))) == expected
        assert open_table().read().count() == 200_000

    def test_finds_rows_by_partial_key(self, spark, tmp_path):
        def make_rows(count, value):
            far_future = "date_add(DATE'9999-12-30', int(id % 3)) AS day"
            return spark.range(count).selectExpr(
                "id div 3 AS key", far_future, f"{value} AS n"
            )

        table = KeyedTable(spark, str(tmp_path), ["key", "day"], F.unix_date("day"))
        table.upsert(make_rows(9, 1), 0)
        table.upsert(make_rows(4, 2), 1)
        second_key = spark.range(1, 2).toDF("key")
        assert to_sorted_tuples(table.find(second_key).select("n")) == [
            (1,),
            (1,),
            (2,),
        ]
        assert (
            to_sorted_tuples(table.find(second_key, after_batch=0).select("n"))
            == [(1,)] * 3
        )
        assert (
            to_sorted_tuples(table.find(make_rows(3, 0).drop("n")).select("n"))
            == [(2,)] * 3
        )

    def test_skipped_batch_raises(self, spark, tmp_path):
        with pytest.raises(ValueError, match="needs batch 0 before batch 1"):
            KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1), 1)

    @pytest.mark.parametrize(
        "job, step, sql",
        [
            (
                demand.merge_weekly_demand,
                "merge_lines",
                demand_sql.MERGED_WEEKLY_DEMAND,
            ),
            (
                customers.merge_user_profiles,
                "merge_purchases",
                customers_sql.MERGED_USER_PROFILES,
            ),
        ],
        ids=["weekly_demand", "user_profiles"],
    )
    def test_merge_job_resumes_from_failed_batch(
        self, spark, messy, tmp_path, monkeypatch, job, step, sql
    ):
        original_merge = getattr(maintained, step)

        def fail_on_last_batch(*args):
            if args[-1] == 2:
                raise InterruptedError
            original_merge(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(maintained, step, fail_on_last_batch)
            job(spark, messy, str(tmp_path))
        for _ in range(2):
            assert_results_equal(job(spark, messy, str(tmp_path)), run_sql(sql, messy))
        assert len(list(tmp_path.glob("0*"))) == 3
        with pytest.raises(ValueError, match="was built with .*2024-12-01"):
            job(spark, messy, str(tmp_path), batch_starts=[])

    @pytest.mark.parametrize(
        "job, table, total",
        [
            (demand.merge_weekly_demand, "order_items", "total_orders"),
            (customers.merge_user_profiles, "user_events", "total_spent"),
        ],
        ids=["weekly_demand", "user_profiles"],
    )
    def test_incremental_batch_is_merged_exactly_once(
        self, spark, small, tmp_path, job, table, total
    ):
        run_job = partial(job, spark, small, str(tmp_path), [])
        expected = run_job().withColumns(
            {total: F.col(total) * 2, "last_batch": F.lit(1)}
        )
        batch_df = Tables(spark, small).read(table)
        with pytest.raises(ValueError, match="needs 1 next"):
            run_job(batch_df)
        for _ in range(2):
            assert_results_equal(run_job(batch_df, batch=1), expected)
