"""Tests for the models: holdout accuracy, data leakage and edge-case input."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import max_by

from marketlake.models import (
    categories,
    delivery,
    demand,
    recommendations,
    review_text,
    segments,
)
from marketlake.models.training import positive_probability
from marketlake.operators.frames import create_local_df
from marketlake.sources.market import read_market
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_rows,
)
from tests.markets import parse_timestamp, make_edge_case_market, write_extract

PURCHASES_SQL = """
    SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2023-07-01' AS earlier
    FROM order_items JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""


def area_under_curve(predictions_df, label_col: str, score_col: str) -> float:
    labeled_pdf = predictions_df.dropna(subset=label_col).toPandas()
    positive = labeled_pdf[label_col] == 1
    u_statistic = (
        labeled_pdf[score_col].rank()[positive].sum()
        - positive.sum() * (positive.sum() + 1) / 2
    )
    return u_statistic / (positive.sum() * (~positive).sum())


def test_late_delivery_model_meets_auc_threshold_and_matches_saved_model(
    spark, large, lake
):
    result_df = delivery.late_delivery_model(spark, large, lake.root)
    assert area_under_curve(result_df, "is_late", "late_probability") > 0.75
    features_df = delivery.checkout_facts(read_market(spark, large)).join(
        result_df, "order_id", "semi"
    )
    rescored_df = delivery.DeliveryModel.load(lake, delivery.LATE_MODEL).score(
        features_df
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df.select("order_id", positive_probability())),
        collect_sorted_rows(result_df.drop("is_late")),
    )


def test_delivery_days_model_beats_median_baseline(spark, large):
    [(error_ratio,)] = query_rows(
        large,
        """
        SELECT avg(abs(actual_days - predicted_days)) / avg(abs(actual_days - (
            SELECT median(epoch(order_delivered_customer_date - order_purchase_timestamp)) / 86400 FROM order_headers
            WHERE order_delivered_customer_date BETWEEN order_purchase_timestamp AND '2023-07-01'
        ))) FROM result
        """,
        result=delivery.delivery_days_model(spark, large),
    )
    assert error_ratio < 0.8


@pytest.mark.parametrize(
    "model", [delivery.late_delivery_model, delivery.delivery_days_model]
)
def test_delivery_models_score_all_holdout_orders_without_outcome_leakage(
    spark, awkward, tmp_path, model
):
    tables = make_edge_case_market(seed=1)
    holdout_orders = [
        order
        for order in tables["order_headers"]
        if order[3] and order[3] >= parse_timestamp("2023-07-01")
    ]
    masked_orders = [
        (*o[:2], None, o[3], None, None, None, o[7]) if o in holdout_orders else o
        for o in tables["order_headers"]
    ]
    predictions = [
        [
            (order_id, value)
            for order_id, _, value in collect_sorted_rows(model(spark, location))
        ]
        for location in (
            awkward,
            write_extract(tmp_path, **{**tables, "order_headers": masked_orders}),
        )
    ]
    assert_same_rows(*predictions)
    assert sorted(order_id for order_id, _ in predictions[0]) == sorted(
        order[0] for order in holdout_orders
    )
    assert all(math.isfinite(value) and value >= 0 for _, value in predictions[0])


def test_second_seller_of_order_affects_delivery_predictions(spark, tmp_path):
    def make_order(order_id: str, purchase_date: str, delivery_days: int) -> tuple:
        start = parse_timestamp(purchase_date)
        return (
            order_id,
            "c",
            "delivered",
            start,
            None,
            None,
            start + timedelta(delivery_days),
            start + timedelta(10),
        )

    history = [
        (f"{seller}{n}", seller, days)
        for seller, days in (("quick", 2), ("slow", 30))
        for n in range(60)
    ]
    location = write_extract(
        tmp_path,
        order_headers=[
            make_order(order_id, "2023-01-05", days) for order_id, _, days in history
        ]
        + [make_order(order_id, "2023-08-01", 5) for order_id in ("mixed", "plain")],
        order_items=[
            {"order_id": order_id, "order_item_id": item_id, "seller_id": seller}
            for order_id, seller, item_id in [
                (order_id, seller, 1) for order_id, seller, _ in history
            ]
            + [
                ("mixed", "quick", 1),
                ("mixed", "slow", 2),
                ("plain", "quick", 1),
                ("plain", "quick", 2),
            ]
        ],
    )
    for model in (delivery.late_delivery_model, delivery.delivery_days_model):
        (_, _, mixed_prediction), (_, _, plain_prediction) = collect_sorted_rows(
            model(spark, location)
        )
        assert mixed_prediction > 2 * plain_prediction


def test_text_model_predicts_low_review_scores(spark, large, lake):
    result_df = review_text.low_score_text_model(spark, large, lake.root)
    assert area_under_curve(result_df, "is_low", "low_probability") > 0.9
    # Synthetic comments. The last two differ only after a long prefix of out-of-vocabulary words.
    texts = [
        "😀",
        "zzyzx " * 5000 + "merece nota máxima",
        "zzyzx " * 5000 + "veio com trinca e cheira a mofo",
    ]
    comments_df = create_local_df(
        spark, enumerate(texts), f"n int, {review_text.MESSAGE_COLUMN} string"
    )
    _, (_, _, praise_probability), (_, _, complaint_probability) = collect_sorted_rows(
        review_text.score_comments(lake, comments_df)
    )
    assert praise_probability < 0.5 < complaint_probability


def test_topic_model_separates_comments_by_theme(spark, tmp_path, lake):
    rng = random.Random(2)
    # Synthetic comments, each sampled from the vocabulary of a single theme.
    themes = [
        ["entrega", "atraso", "correio", "prazo"],
        ["tecido", "costura", "tamanho", "manga"],
        ["cobrança", "cartão", "estorno", "valor"],
    ]
    reviews = [
        {
            "review_id": f"{n % 3}-{n}",
            "order_id": "o",
            review_text.MESSAGE_COLUMN: " ".join(rng.choices(themes[n % 3], k=8)),
        }
        for n in range(300)
    ]
    reviews[1][review_text.MESSAGE_COLUMN] += " zíper"
    reviews.append(
        {"review_id": "wordless", "order_id": "o", review_text.MESSAGE_COLUMN: "10!"}
    )
    location = write_extract(tmp_path / "extract", order_reviews=reviews)
    topics_pdf = review_text.review_topics(
        spark, location, lake.root, topics=3
    ).toPandas()
    assert (
        np.allclose(topics_pdf.groupby("review_id").weight.sum(), 1)
        and len(topics_pdf) == 3 * 301
    )
    dominant_pdf = topics_pdf[topics_pdf.weight > 0.8]
    assert len(dominant_pdf) == 300 and dominant_pdf.groupby(
        dominant_pdf.review_id.str[0]
    ).topic.nunique().tolist() == [1, 1, 1]
    assert dominant_pdf.topic.nunique() == 3

    new_reviews = [("common", "Atraso do correio"), ("rare", "zíper")]
    new_reviews = review_text.infer_topic_distribution(
        lake,
        create_local_df(
            spark, new_reviews, f"review_id string, {review_text.MESSAGE_COLUMN} string"
        ),
    )
    top_terms = dict(
        collect_sorted_rows(
            new_reviews.groupBy("review_id").agg(max_by("topic_terms", "weight"))
        )
    )
    assert (
        "correio" in top_terms["common"].split()[:4]
        and "costura" in top_terms["rare"].split()[:4]
    )


def test_category_model_meets_accuracy_threshold_and_matches_saved_model(
    spark, large, lake
):
    result_df = categories.missing_category_model(spark, large, lake.root)
    holdout_pdf = result_df.dropna(subset="known_category").toPandas()
    assert (
        len(holdout_pdf) > 500
        and (holdout_pdf.known_category == holdout_pdf.predicted_category).mean() > 0.7
    )
    market = read_market(spark, large)
    features_df = categories.product_features(market).join(
        result_df, "product_id", "semi"
    )
    rescored_df = categories.CategoryModel.load(lake).predict(
        features_df, categories.product_seller_pairs(market)
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(result_df)


def test_holdout_categories_do_not_leak_into_predictions(spark, awkward, tmp_path):
    tables = make_edge_case_market(seed=1)
    masked_products = [
        (p[0], "secret", *p[2:]) if p[0][-1] in "01" else p for p in tables["products"]
    ]
    original_predictions, masked_predictions = (
        collect_sorted_rows(
            categories.missing_category_model(spark, location).drop("known_category")
        )
        for location in (
            awkward,
            write_extract(tmp_path, **{**tables, "products": masked_products}),
        )
    )
    assert original_predictions == masked_predictions and all(
        category for _, category in original_predictions
    )
    assert {product for product, _ in original_predictions} == {
        p[0] for p in tables["products"] if p[0][-1] in "01" or not p[1]
    }


def test_segments_form_compact_clusters_and_match_saved_model(spark, small, lake):
    result_df = segments.customer_segments(spark, small, lake.root)
    assert_matches_sql(result_df.drop("segment"), small, "{{buyer_profiles}}")
    buyers_pdf = result_df.toPandas()
    points = np.log1p(
        buyers_pdf[list(segments.FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(buyers_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment].sum()
        < 0.4 * (points**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() > 0.95
    assert collect_sorted_rows(
        segments.Segments.load(lake).assign(result_df.drop("segment"))
    ) == collect_sorted_rows(result_df)
    assert lake.tables() == []


@pytest.mark.parametrize("extract", ["large", "awkward"])
def test_recommendations_exclude_purchased_products_and_fill_all_ranks(
    spark, request, extract
):
    location = request.getfixturevalue(extract)
    recommended, purchased, holdout = {}, {}, {}
    for customer, _, product in sorted(
        collect_sorted_rows(recommendations.product_recommendations(spark, location))
    ):
        recommended.setdefault(customer, []).append(product)
    for customer, product, before_cutoff in query_rows(location, PURCHASES_SQL):
        (purchased if before_cutoff else holdout).setdefault(customer, set()).add(
            product
        )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    for customer, products in purchased.items():
        top_products = recommended.get(customer, [])
        assert (
            len(set(top_products) & buyer_counts.keys() - products)
            == len(top_products)
            == min(10, len(buyer_counts) - len(products))
        )

    if extract == "large":
        popular_products = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )[:500]
        returning_customers = purchased.keys() & holdout.keys()
        baseline_hits = sum(
            bool(
                holdout[u]
                & set([p for p in popular_products if p not in purchased[u]][:10])
            )
            for u in returning_customers
        )
        assert (
            sum(bool(holdout[u] & set(recommended[u])) for u in returning_customers)
            > baseline_hits
        )
        assert (
            max(Counter(map(frozenset, recommended.values())).values())
            < len(recommended) / 4
        )


def test_recommendations_match_brute_force_scoring(spark, awkward):
    """The model reads only the top of each ranking, but must match scoring every product for every customer."""
    purchases_df = recommendations.purchases_before(
        read_market(spark, awkward), "2023-07-01"
    )
    history = sorted(
        collect_sorted_rows(purchases_df),
        key=lambda row: (*row[:3], row[3] is not None, row[3] or ""),
    )
    rankings = defaultdict(Counter)
    last_purchase = {}
    purchased = defaultdict(set)
    for customer, _, product, seller in history:
        rankings["market", ""][product] += 1
        rankings["seller", seller][product] += seller is not None
        if customer in last_purchase:
            rankings["product", last_purchase[customer][0]][product] += 1
            rankings["product", product][last_purchase[customer][0]] += 1
        last_purchase[customer] = (product, seller)
        purchased[customer].add(product)

    def compute_boost(kind: str, subject: str, product: str) -> float:
        ranking = rankings[kind, subject]
        return (
            recommendations.RANKING_WEIGHTS[kind]
            * ranking[product]
            / (ranking.total() + recommendations.RANKING_SHRINKAGE)
        )

    top_ten_sales = sum(
        sales_count for _, sales_count in rankings["market", ""].most_common(10)
    )
    expected = []
    for customer, (last_product, last_seller) in last_purchase.items():
        scores = {
            candidate: sales_count / top_ten_sales
            + max(
                compute_boost("product", last_product, candidate),
                compute_boost("seller", last_seller, candidate),
            )
            for candidate, sales_count in rankings["market", ""].items()
            if candidate not in purchased[customer]
        }
        top_candidates = sorted((-score, product) for product, score in scores.items())[
            :10
        ]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_candidates, start=1)
        ]
    assert_same_rows(
        collect_sorted_rows(recommendations.recommend(purchases_df)), expected
    )


def test_candidates_are_shuffled_once_unless_buyer_exceeds_task_limit(
    spark, monkeypatch, capsys
):
    rows = [(f"u{i % 9}", i, f"p{i % 14}", f"s{i % 3}") for i in range(30)]
    schema = "customer_unique_id string, order_purchase_timestamp long, product_id string, seller_id string"
    results = []
    for limit, partitioned_by_product in ((1000, False), (30, True)):
        monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", limit)
        recommendations_df = recommendations.recommend(
            create_local_df(spark, rows, schema)
        )
        recommendations_df.explain()
        ranking_plan = capsys.readouterr().out.split("Union")[0]
        assert (
            bool(
                re.search(
                    r"hashpartitioning\(customer_unique_id#\d+, product_id",
                    ranking_plan,
                )
            )
            == partitioned_by_product
        )
        results.append(collect_sorted_rows(recommendations_df))
    assert len(results[0]) == 90 and results[0] == results[1]


def test_forecast_beats_recent_demand_baseline(spark, large):
    [(row_count, mismatched_actuals, error_ratio)] = query_rows(
        large,
        """
        WITH weeks AS (
            SELECT product_category_name, date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
                count(*) AS n
            FROM {{sales}} JOIN products USING (product_id) GROUP BY ALL
        )
        SELECT count(*), count(*) FILTER (actual_units <> coalesce(n, 0)),
            sum(abs(actual_units - forecast_units)) / sum(abs(actual_units - coalesce(recent, 0)))
        FROM result LEFT JOIN weeks USING (product_category_name, week_start) LEFT JOIN (
            SELECT product_category_name, sum(n) / 8 AS recent FROM weeks
            WHERE week_start BETWEEN '2023-08-07' AND '2023-09-25' GROUP BY 1
        ) USING (product_category_name)
        """,
        result=demand.category_demand_forecast(spark, large),
    )
    assert (row_count, mismatched_actuals) == (60 * 12, 0) and error_ratio < 0.85


def test_daily_forecast_extrapolates_trend_weekly_seasonality_and_peaks():
    days = pd.date_range("2022-01-01", "2023-12-24")
    actuals = pd.Series(
        (500 + np.arange(len(days))) * np.where(days.dayofweek == 6, 0.5, 1), days
    )
    actuals[(days.month == 11) & (days.day == 25)] *= 3
    forecast = demand.forecast_days(actuals[:"2023-10-01"], days[days >= "2023-10-02"])
    assert np.allclose(forecast, actuals["2023-10-02":], rtol=0.03)


def test_forecast_trend_uses_old_sales_but_ignores_gap_after_outlier_date():
    steady_sales = pd.Series(100, pd.date_range("2020-01-01", "2023-10-01"))
    horizon = pd.date_range("2023-10-02", periods=7)
    high_early_sales = steady_sales.where(steady_sales.index >= "2021-01-01", 900)
    sales_with_outlier = pd.concat(
        [pd.Series(1, pd.to_datetime(["1900-01-01"])), steady_sales["2023":]]
    )
    assert (
        demand.forecast_days(high_early_sales, horizon).sum()
        < 0.9 * demand.forecast_days(steady_sales, horizon).sum()
    )
    assert demand.forecast_days(sales_with_outlier, horizon).sum() == pytest.approx(
        700, rel=0.01
    )


def test_required_pages_for_heavy_buyer_are_capped_at_ranking_length(spark):
    schema = "customer_unique_id string, product_id string, seller_id string, products_owned long"
    rankings_df = spark.range(1, 71).selectExpr(
        "'market' AS kind", "'' AS subject", "id AS chart_place"
    )
    pages_df = recommendations.required_ranking_pages(
        create_local_df(spark, [("u", "p", "s", 10**9)], schema), rankings_df, 10
    )
    assert collect_sorted_rows(pages_df.groupBy("kind").count()) == [
        ("market", 3),
        ("product", 1),
        ("seller", 1),
    ]


def test_forecast_ignores_purchases_after_cutoff(spark, awkward, tmp_path):
    tables = make_edge_case_market(seed=1)
    training_orders = [
        order
        for order in tables["order_headers"]
        if order[3] and order[3] < parse_timestamp("2023-10-02")
    ]
    full_forecast, truncated_forecast = (
        collect_sorted_rows(
            demand.category_demand_forecast(spark, location).drop("actual_units")
        )
        for location in (
            awkward,
            write_extract(tmp_path, **{**tables, "order_headers": training_orders}),
        )
    )
    assert_same_rows(full_forecast, truncated_forecast)
    assert full_forecast and all(
        math.isfinite(units) and units >= 0 for *_, units in full_forecast
    )


MODELS = [
    segments.customer_segments,
    delivery.late_delivery_model,
    delivery.delivery_days_model,
    review_text.low_score_text_model,
    review_text.review_topics,
    categories.missing_category_model,
    recommendations.product_recommendations,
    demand.category_demand_forecast,
]


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).count() == 0


@pytest.mark.parametrize("model", MODELS[:6] + MODELS[7:])
def test_single_order_input_returns_valid_predictions(spark, tmp_path, model):
    timestamp = parse_timestamp("2023-08-01")
    location = write_extract(
        tmp_path,
        order_headers=[("o", "c", "shipped", timestamp, None, None, None, None)],
        order_items=[("o", 1, "p7", None, None, None, None)],
        order_reviews=[("r", "o", 1, None, "palavra", timestamp, None)],
        customers=[("c", "u", None, None, None)],
        products=[
            {"product_id": "p7", "product_category_name": "beds"},
            {"product_id": "p8"},
        ],
    )
    rows = collect_sorted_rows(model(spark, location))
    assert rows and all(row[-1] is not None and row[-1] == row[-1] for row in rows)
