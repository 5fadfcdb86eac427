"""Tests for recommender training, persistence and serving, checked against brute-force rankings."""

import json
import logging
import shutil
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.operators import recommendation_answers
from larder.operators import similarity
from larder.operators.segments import SegmentationModel
from larder.plans import customers_sql, recommendations, recommendations_sql, segments
from larder.sources import folders
from larder.sources.recommender_store import CorruptStoreError, RecommenderStore
from larder.sources.versions import read_published
from tests import brute_force
from tests.comparing import index_by_key, records, run_sql
from tests.made_up import make_purchase, write_tables

NO_ACTIVITY_RESPONSE = {
    "data_available": False,
    "message": "No recent activity found for this customer",
}


@pytest.fixture(scope="module")
def store(source, tmp_path_factory):
    return str(tmp_path_factory.mktemp("recommender"))


@pytest.fixture(scope="module")
def clusters(spark, source, store):
    members_df = recommendations.train_recommender(spark, source, store)
    return {row.user_id: row.cluster for row in members_df.collect()}


@pytest.fixture
def ranking(source, clusters, monkeypatch):
    """Return each cluster's expected rows in rank order, and fail the test on any retraining."""
    monkeypatch.setattr(
        SegmentationModel, "learn", lambda *_: pytest.fail("the store was not used")
    )
    catalog_query = f"FROM ({customers_sql.ITEM_DETAILS}) ORDER BY price, title NULLS LAST, time_of_day"
    catalog = {
        row["item_id"]: row for row in reversed(records(run_sql(catalog_query, source)))
    }
    rows_by_cluster = defaultdict(list)
    for cluster, items in brute_force.rank_items_by_cluster(
        brute_force.clean_events(source), clusters
    ).items():
        for rank, (item_id, units, buyer_count) in enumerate(items, 1):
            details = catalog.get(item_id, {})
            rows_by_cluster[cluster].append(
                {
                    "cluster": cluster,
                    "item_id": item_id,
                    "total_purchases": units,
                    "unique_users": buyer_count,
                    "popularity_score": (7 * units + 3 * buyer_count) / 10,
                    "cluster_rank": rank,
                    **{
                        name: details.get(name)
                        for name in ("title", "price", "time_of_day")
                    },
                }
            )
    return rows_by_cluster


def shown(dish):
    defaults = {
        "title": f"Food Item {dish['item_id']}",
        "price": 0.0,
        "time_of_day": "Any",
    }
    return dish | {
        name: value for name, value in defaults.items() if dish[name] is None
    }


def assert_rows_equal(result_df, expected):
    """Assert that the DataFrame matches the expected rows on its own columns, ignoring order."""
    expected_tuples = [
        tuple(row[name] for name in result_df.columns) for row in expected
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        expected_tuples, key=str
    )


def test_ranks_items_within_each_cluster(spark, source, store, ranking):
    expected = [item for items in ranking.values() for item in items]
    assert_rows_equal(
        recommendations.cluster_item_ranking(spark, source, store), expected
    )


def test_recommends_cluster_top_three_to_every_customer(
    spark, source, store, clusters, ranking, tmp_path
):
    recommendations.recommend_all_customers(
        spark, source, store, str(tmp_path), count=1
    )
    recommendations.recommend_all_customers(spark, source, store, str(tmp_path))
    expected = [
        shown(item) | {"user_id": user}
        for user, cluster in clusters.items()
        for item in ranking[cluster][:3]
    ]
    assert_rows_equal(read_published(spark, str(tmp_path)), expected)


def test_unbought_recommendations_exclude_purchases_at_any_rank(
    spark, source, store, clusters, ranking
):
    purchases = index_by_key(
        run_sql(customers_sql.USER_ITEM_PURCHASES, source), "user_id", "item_id"
    )
    expected = []
    for user, cluster in clusters.items():
        unbought_items = [
            item
            for item in ranking[cluster]
            if (user, item["item_id"]) not in purchases
        ]
        for pick, item in enumerate(unbought_items[:3], 1):
            expected.append(shown(item) | {"user_id": user, "pick": pick})
    assert_rows_equal(
        recommendations.unbought_item_recommendations(spark, source, store), expected
    )


def test_time_of_day_top_items_follow_cluster_ranking(spark, source, store, ranking):
    groups = defaultdict(list)
    for cluster, items in ranking.items():
        for item in map(shown, items):
            groups[cluster, item["time_of_day"]].append(item)
    expected = [
        item | {"pick": n}
        for group in groups.values()
        for n, item in enumerate(group[:3], 1)
    ]
    assert_rows_equal(
        recommendations.time_of_day_top_items(spark, source, store), expected
    )


def test_report_has_expected_row_for_each_request(
    spark, source, store, clusters, ranking
):
    triage = index_by_key(
        run_sql(recommendations_sql.RECOMMENDATION_REQUEST_TRIAGE, source), "request_id"
    )
    activity = index_by_key(
        run_sql(customers_sql.RECENT_USER_ACTIVITY, source), "user_id"
    )
    report = index_by_key(
        recommendations.recommendation_report(spark, source, store=store), "request_id"
    )
    assert set(report) == set(triage)
    for request_id, request in triage.items():
        customer, top_n = request["customer_id"], request["top_n"]
        expected = dict.fromkeys(recommendation_answers.REPORT_COLUMNS)
        expected |= {"request_id": request_id, "customer_id": customer, "top_n": top_n}
        if top_n is None:
            assert report[request_id] == expected | {"status": "invalid_request"}
            continue
        recent_activity = activity.get(customer, NO_ACTIVITY_RESPONSE)
        expected |= {
            name: recent_activity.get(name)
            for name in ("data_available", "total_quantity")
        }
        expected["total_spent"] = pytest.approx(recent_activity.get("total_spent"))
        if customer not in clusters:
            expected |= {
                "status": "unknown_customer",
                "available_customers": len(clusters),
            }
            assert report[request_id] == expected
            continue
        top_items = [shown(item) for item in ranking[clusters[customer]][:top_n]]
        mean_price = sum(item["price"] for item in top_items) / max(len(top_items), 1)
        assert report[request_id] == expected | {
            "status": "ok",
            "cluster_id": clusters[customer],
            "user_segment": f"Cluster {clusters[customer]}",
            "predictions": [
                {
                    k: str(v) if k == "item_id" else v
                    for k, v in item.items()
                    if k != "cluster"
                }
                for item in top_items
            ],
            "total_recommendations": len(top_items),
            "avg_predicted_price": pytest.approx(mean_price, abs=0.00501),
            "total_popularity_score": pytest.approx(
                sum(item["popularity_score"] for item in top_items)
            ),
            "confidence": "High" if len(top_items) == top_n else "Medium",
        }


def test_documents_match_report_as_nested_json(spark, source, store, ranking):
    activity = index_by_key(
        run_sql(customers_sql.RECENT_USER_ACTIVITY, source), "user_id"
    )
    report = index_by_key(
        recommendations.recommendation_report(spark, source, store=store), "request_id"
    )
    document_rows = recommendations.recommendation_documents(
        spark, source, store=store
    ).collect()
    assert sorted(row.request_id for row in document_rows) == sorted(report)
    for request_id, status, document_json in document_rows:
        row, document = report[request_id], json.loads(document_json)
        assert status == row["status"]
        if status == "invalid_request":
            assert list(document) == ["error"]
            continue

        customer = row["customer_id"]
        recent_activity = document.pop("current_data")
        expected = dict.fromkeys(recent_activity) | activity.get(
            customer, NO_ACTIVITY_RESPONSE
        )
        expected["user_id"] = customer
        if expected["last_purchase_date"]:
            expected["last_purchase_date"] = (
                f"{expected['last_purchase_date']:%Y-%m-%dT%T.%f}Z"
            )
        assert recent_activity == pytest.approx(expected)
        if status == "unknown_customer":
            assert document == {
                "error": f"No recommendations available for customer {customer}. "
                "Customer not found in training data.",
                "available_customers": row["available_customers"],
            }
            continue
        summary_fields = (
            "total_recommendations",
            "avg_predicted_price",
            "total_popularity_score",
        )
        assert document == {
            "customer_id": customer,
            "cluster_id": row["cluster_id"],
            "recommendations": {
                name: row[name] for name in ("predictions", *summary_fields)
            },
            "insights": {
                "user_segment": row["user_segment"],
                "recommendation_basis": "Collaborative filtering based on similar users",
                "confidence": row["confidence"],
            },
            "model_metadata": {
                "model_version": "20250111_120000",
                "training_date": "2025-01-11T12:00:00",
                "total_clusters": 8,
            },
        }


class TestThreeCustomers:
    """Hand-computed cases: two customers share a cluster, and a third has only a null item ID."""

    EVENTS = [
        make_purchase("u1", 1, 2, 5.0),
        make_purchase("u2", 1, 1, 5.0),
        make_purchase("u1", 2, 3, 2.0),
        make_purchase("u2", 3, 3, 4.0),
        make_purchase("u2", 2, 0, 2.0),
        make_purchase(
            "u3",
            None,
            1,
            99.0,
            age_group="65+",
            area="far",
            gender="male",
            country="else",
        ),
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def trained(cls, spark, tmp_path_factory):
        folder = tmp_path_factory.mktemp("three")
        requests = enumerate([("u1", None), ("u2", "5"), ("u3", "1"), ("u9", "3")])
        write_tables(
            folder,
            catalog_items=[
                {"id": 1, "title": "Soup", "price": 5.0},
                {"id": 2, "title": "Tea", "price": 2.0},
            ],
            user_events=cls.EVENTS,
            recommendation_requests=[
                {"request_id": n, "customer_id": user, "top_n": top_n}
                for n, (user, top_n) in requests
            ],
        )
        recommendations.train_recommender(spark, str(folder), str(folder), n_clusters=2)
        return folder

    @pytest.fixture
    def folder(self, trained, tmp_path):
        """Return a copy of the tables and model store that the test can modify."""
        return str(shutil.copytree(trained, tmp_path / "copy"))

    def report(self, spark, folder):
        report_df = recommendations.recommendation_report(spark, folder, store=folder)
        return report_df.orderBy("request_id").collect()

    def test_report_matches_hand_computed_values(self, spark, folder):
        default, top_five, empty, unknown = self.report(spark, folder)
        assert [
            (item.title, item.popularity_score) for item in default.predictions
        ] == [
            ("Soup", 2.7),
            ("Tea", 2.4),
            ("Food Item 3", 2.4),
        ]
        assert default[-4:] == (3, 2.33, 7.5, "High")
        assert top_five[-4:] == (3, 2.33, 7.5, "Medium")
        assert empty[-5:] == ([], 0, 0, 0, "Medium")
        assert (unknown.status, unknown.available_customers) == ("unknown_customer", 3)

    def test_serves_newly_assigned_customers(self, spark, folder, tmp_path):
        updated_source = write_tables(
            tmp_path / "later", user_events=[*self.EVENTS, make_purchase("u9", 1)]
        )
        segments.assign_new_customers(spark, updated_source, folder)
        default, *_, new_customer = self.report(spark, folder)
        assert (new_customer.status, new_customer.predictions) == (
            "ok",
            default.predictions,
        )

    def test_error_lists_every_corrupt_component(self, spark, folder):
        version_path = Path(RecommenderStore(spark, folder).folder.latest().path)
        shutil.rmtree(version_path / "scaler")
        max(
            (version_path / "user_clusters").glob("part-*"),
            key=lambda f: f.stat().st_size,
        ).unlink()
        # Corrupt one of the component's part files.
        min((version_path / "item_details").glob("part-*")).write_bytes(b"not parquet")
        error_pattern = r"scaler is missing; user_clusters has \d of 3 rows; item_details is unreadable"
        with pytest.raises(CorruptStoreError, match=error_pattern):
            recommendations.recommender_store_summary(spark, folder, folder)

        shutil.rmtree(version_path / "metadata")
        with pytest.raises(CorruptStoreError, match="metadata"):
            self.report(spark, folder)

    @pytest.mark.parametrize(
        "lost, statuses, error",
        [
            ("scaler", ["ok", "unknown_customer"], None),
            (
                "cluster_recommendations",
                ["failed", "unknown_customer"],
                "Cluster recommendations",
            ),
            ("user_clusters", ["failed", "failed"], "User clusters"),
        ],
    )
    def test_serving_can_report_missing_component_and_continue(
        self, spark, folder, caplog, lost, statuses, error
    ):
        shutil.rmtree(Path(RecommenderStore(spark, folder).folder.latest().path, lost))
        documents_df = recommendations.recommendation_documents(
            spark, folder, store=folder, carry_on=True
        )
        known, *_, unknown = documents_df.orderBy("request_id").collect()
        assert [
            known.status,
            unknown.status,
        ] == statuses and f"{lost} is missing" in caplog.text
        document = json.loads(known.document)
        assert document.get("error") == (
            error and f"Prediction failed: {error} not loaded"
        )
        assert document["current_data"]["total_quantity"] == 5

    def test_serving_can_continue_when_events_are_unreadable(
        self, spark, folder, caplog
    ):
        before = self.report(spark, folder)
        # Corrupt the events table.
        Path(folder, "user_events.parquet").write_bytes(b"not parquet")
        report_df = recommendations.recommendation_report(
            spark, folder, store=folder, carry_on=True
        )
        after = report_df.orderBy("request_id").collect()
        assert [row.predictions for row in after] == [row.predictions for row in before]
        assert not any(row.data_available or row.error for row in after)
        assert "serving without recent activity" in caplog.text

    def test_rejects_segments_only_or_missing_store(self, spark, folder, tmp_path):
        store = str(tmp_path / "store")
        segments.assign_new_customers(spark, folder, store, datetime(2025, 6, 1))
        for invalid_store in store, str(tmp_path / "mistyped"):
            with pytest.raises(FileNotFoundError, match="run train_recommender first"):
                recommendations.recommendation_report(
                    spark, folder, store=invalid_store
                )

    def test_similar_dishes_across_blocks_and_shards(self, spark, folder, monkeypatch):
        monkeypatch.setattr(similarity, "DISHES_PER_BLOCK", 1)
        monkeypatch.setattr(similarity, "ROWS_PER_TASK", 1)
        high_similarity = pytest.approx(2 / 5**0.5)
        low_similarity = pytest.approx(1 / 5**0.5)
        assert sorted(
            map(tuple, recommendations.similar_dishes(spark, folder).collect())
        ) == [
            (1, 1, 2, 1, high_similarity, "Tea"),
            (1, 2, 3, 1, low_similarity, "Food Item 3"),
            (2, 1, 1, 1, high_similarity, "Soup"),
            (3, 1, 1, 1, low_similarity, "Soup"),
        ]

    def test_trains_and_serves_from_string_typed_feeds(self, spark, folder, tmp_path):
        for table, id_col in ("catalog_items", "id"), ("user_events", "item_id"):
            df = spark.read.parquet(f"{folder}/{table}.parquet")
            string_cols = {name: F.col(name).cast("string") for name in df.columns}
            string_cols |= {
                id_col: F.concat(F.lit("sku-"), string_cols[id_col]),
                "orders_count": F.lit("n/a"),
            }
            df.withColumns(string_cols).write.parquet(f"{tmp_path}/{table}.parquet")
        results = index_by_key(
            recommendations.recommend_from_text_feed(spark, str(tmp_path)), "user_id"
        )
        assert [results[user]["unreadable_values"] for user in ("u1", "u2", "u3")] == [
            2,
            3,
            1,
        ]
        assert (results["u2"]["orders_count"], results["u2"]["total_spent"]) == (0, 17)
        assert results["u2"]["item_ids"] == ["sku-3", "sku-1"]
        assert results["u2"]["titles"] == ["Food Item sku-3", "Soup"]
        assert results["u3"]["item_ids"] == []

    def test_missing_metadata_fields_default_to_unknown(self, spark, folder):
        version_path = RecommenderStore(spark, folder).folder.latest().path
        partial_metadata_df = spark.createDataFrame(
            [Row(n_clusters=2)], "n_clusters int"
        )
        partial_metadata_df.write.json(f"{version_path}/metadata", mode="overwrite")
        documents_df = recommendations.recommendation_documents(
            spark, folder, store=folder
        )
        assert json.loads(documents_df.filter("request_id = 0").first().document)[
            "model_metadata"
        ] == {
            "model_version": "unknown",
            "training_date": "unknown",
            "total_clusters": 2,
        }

    def test_interrupted_training_leaves_served_model_unchanged(
        self, spark, folder, monkeypatch, caplog
    ):
        before = self.report(spark, folder)
        write_table = folders.write_table

        def fail_on_item_details(df, path):
            if path.endswith("/item_details"):
                raise InterruptedError
            return write_table(df, path)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(folders, "write_table", fail_on_item_details)
            recommendations.train_recommender(
                spark, folder, folder, datetime(2025, 2, 1)
            )
        assert self.report(spark, folder) == before

        with caplog.at_level(logging.INFO, "larder"):
            recommendations.train_recommender(
                spark, folder, folder, datetime(2025, 2, 1)
            )
        summary = recommendations.recommender_store_summary(
            spark, folder, folder
        ).first()
        assert (summary.model_version, summary.n_clusters) == ("20250201_000000", 8)
        assert (
            "{'catalog_items': 2, 'user_events': 5, 'users': 3, 'clusters': 3}"
            in caplog.text
        )


def test_ranking_and_item_details_share_one_purchase_scan(spark, tmp_path, monkeypatch):
    learn = SegmentationModel.learn
    write_table = folders.write_table
    units_files = set()
    scanned_units = []

    def learn_spy(*args):
        model = learn(*args)
        units_files.update(model.features.units.inputFiles())
        return model

    def write_table_spy(df, path):
        scanned_units.append(bool(units_files & set(df.inputFiles())))
        return write_table(df, path)

    monkeypatch.setattr(SegmentationModel, "learn", learn_spy)
    monkeypatch.setattr(folders, "write_table", write_table_spy)
    purchases = [("a", 1), ("a", 1), ("b", 1), (None, 1), (None, 2), ("b", None)]
    source = write_tables(
        tmp_path,
        user_events=[make_purchase(user, item_id) for user, item_id in purchases],
        catalog_items=[{"id": item_id, "price": 1.0} for item_id in (None, 1, 1, 2, 3)],
    )
    recommendations.train_recommender(spark, source, source)
    stored_model = RecommenderStore(spark, source).load()

    def collect_purchase_counts(df):
        counts_df = df.select("item_id", "total_purchases", "unique_users")
        return counts_df.orderBy(*counts_df.columns).collect()

    expected_details = [(None, 0, 0), (1, 4, 2), (1, 4, 2), (2, 1, 0), (3, 0, 0)]
    assert (
        collect_purchase_counts(stored_model.components["item_details"])
        == expected_details
    )
    assert collect_purchase_counts(stored_model.ranking) == [(1, 1, 1), (1, 2, 1)]
    assert sum(scanned_units) == 1
