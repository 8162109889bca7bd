"""Test the trained models against reference solutions and held-out data."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfkin.models.choice import assortment_choice_model
from shelfkin.models.factors import rating_factors
from shelfkin.models.product_types import product_type_imputation
from shelfkin.models.recommendations import learned_recommendations
from shelfkin.models.segments import member_segments
from shelfkin.operators.dot_products import top_dot_products
from shelfkin.operators.logit import fit_utilities
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.storage import Journal
from tests.support import (
    to_multiset,
    run_reference_query,
    run_sql,
    to_tuples,
    write_tables,
)

VALID_SALES_SQL = "FROM pos_detail WHERE trantypeind = 'S' AND unitqty > 0 AND lyltycardnbr IS NOT NULL"


def fit_newton_utilities(menus):
    """Maximise the log-posterior with damped Newton steps, given menus as {option: times chosen}."""
    options = sorted({option for menu in menus for option in menu})
    offered = np.array([[option in menu for option in options] for menu in menus])
    wins = np.array([[menu.get(option, 0) for option in options] for menu in menus])
    utility = np.zeros(len(options))
    for _ in range(50):
        probabilities = offered * np.exp(utility) / (offered @ np.exp(utility))[:, None]
        expected = probabilities * wins.sum(axis=1, keepdims=True)
        neg_hessian = np.diag(1 + expected.sum(axis=0)) - expected.T @ probabilities
        utility += (
            np.linalg.solve(neg_hessian, (wins - expected).sum(axis=0) - utility) / 2
        )
    return dict(zip(options, utility, strict=True))


def test_choice_model_matches_newton_fit_on_explicit_choice_sets(
    spark, odd_tables, tmp_path
):
    occasions = {}
    for *occasion, product, chosen, _ in to_tuples(
        run_reference_query(odd_tables, "member_choice_sets")
    ):
        occasions.setdefault(tuple(occasion), {})[product] = int(chosen)
    menus = [
        menu for menu in occasions.values() if len(menu) >= 2 and any(menu.values())
    ]
    utilities = fit_newton_utilities(menus)

    actual = to_tuples(assortment_choice_model(spark, odd_tables, str(tmp_path)))
    choices = {
        name: [menu[name] for menu in menus if name in menu] for name in utilities
    }
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (name, len(chosen), sum(chosen)) for name, chosen in choices.items()
    )
    assert {row[0]: np.log(row[3]) for row in actual} == pytest.approx(
        utilities, abs=0.005
    )
    assert "utility" in spark.read.parquet(str(tmp_path)).columns


def test_fits_low_and_high_volume_markets_together(spark):
    markets = {
        "few": [{"a": 4, "b": 1}, {"b": 2, "c": 0, "d": 1}, {"a": 1, "d": 1}],
        "many": [{"x": 900, "y": 0}],
    }
    rows = [
        (market, f"{market}{i}", option, sum(menu.values()), wins)
        for market, menus in markets.items()
        for i, menu in enumerate(menus)
        for option, wins in menu.items()
    ]
    menus_df = create_literal_df(
        spark,
        rows,
        "market string, menu string, option string, choices bigint, wins bigint",
    )
    expected = fit_newton_utilities(markets["few"] + markets["many"])
    assert dict(to_tuples(fit_utilities(menus_df, ["market"]))) == pytest.approx(
        expected, abs=0.005
    )


def test_top_dot_products_match_brute_force(spark):
    rng = random.Random(4)

    def make_vector(scale):
        return [scale * rng.randint(-4, 8) for _ in range(3)]

    entities = {f"e{i}": make_vector(1.0) for i in range(30)} | {
        "blank": [0.0] * 3,
        "contrary": [-1.0] * 3,
    }
    products = {i: make_vector(0.5 ** rng.randrange(8)) for i in range(60)} | {
        60: [0.0] * 3
    }
    excluded = {
        (entity, product) for entity in entities for product in rng.sample(range(60), 9)
    }
    excluded |= {("e0", product) for product in products} | {
        ("e1", product) for product in range(59)
    }
    expected = []
    for entity, factors in entities.items():
        candidates = [
            product for product in products if (entity, product) not in excluded
        ]
        top_k = sorted(
            (-np.dot(factors, products[product]), product) for product in candidates
        )[:4]
        expected += [
            (entity, product, -neg_score, rank)
            for rank, (neg_score, product) in enumerate(top_k, 1)
        ]

    actual_df = top_dot_products(
        create_literal_df(
            spark, entities.items(), "entity_id string, factors array<double>"
        ),
        create_literal_df(
            spark, products.items(), "product_id bigint, factors array<double>"
        ),
        create_literal_df(spark, excluded, "entity_id string, product_id bigint"),
        k=4,
        block_size=6,
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_recommendations_predict_held_out_purchases(spark, sample_tables, tmp_path):
    history = {}
    query = f"SELECT lyltycardnbr::VARCHAR, min(trandt), prodirlnbr {VALID_SALES_SQL} GROUP BY ALL ORDER BY ALL"
    for member, day, product in to_tuples(run_sql(sample_tables, query)):
        if day and product:
            history.setdefault(member, []).append(product)
    held_out = {
        member: products.pop()
        for member, products in history.items()
        if len(products) >= 3
    }
    popularity = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], str(product))
    )
    best_seller_hits = sum(
        product
        in [
            candidate for candidate in best_sellers if candidate not in history[member]
        ][:10]
        for member, product in held_out.items()
    )

    actual = to_tuples(learned_recommendations(spark, sample_tables, str(tmp_path)))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (member, rank) for member in history for rank in range(1, 11)
    )
    for member, _, product, _, is_held_out in actual:
        assert product in popularity and product not in history[member]
        assert is_held_out == (held_out.get(member) == product)
    hits = sum(row[-1] for row in actual)
    assert hits > 3 * best_seller_hits
    assert Journal(spark, f"{tmp_path}/report").state == {
        "hidden_purchases": len(held_out),
        "hit_rate": hits / len(held_out),
        "best_seller_hit_rate": best_seller_hits / len(held_out),
    }


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_segments_are_compact_and_centroids_are_saved(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    sales_pdf = run_sql(
        tables,
        f"SELECT lyltycardnbr::VARCHAR AS member, dvsnnbr, unitqty {VALID_SALES_SQL}",
    ).to_pandas()
    units = sales_pdf.pivot_table("unitqty", "member", "dvsnnbr", "sum", fill_value=0)
    profiles = units.div(units.sum(axis=1), axis=0)

    def compute_squared_distances(labels):
        return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    actual = (
        member_segments(spark, tables, str(tmp_path))
        .toPandas()
        .set_index("member_id")
        .sort_index()
    )
    assert actual.top_division.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert actual.squared_distance.to_dict() == pytest.approx(
        compute_squared_distances(actual.segment).to_dict()
    )
    baseline_labels = actual.top_division.where(
        actual.top_division.isin(actual.top_division.value_counts().index[:7]), -1
    )
    assert (
        actual.squared_distance.sum()
        <= 1.2 * compute_squared_distances(baseline_labels).sum()
    )

    centroids = np.stack(
        spark.read.parquet(str(tmp_path)).toPandas().sort_values("segment").mean_profile
    )
    assert centroids == pytest.approx(
        profiles.groupby(actual.segment).mean().to_numpy()
    )
    min_squared_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (actual.squared_distance <= min_squared_distances + 1e-12).mean() >= 0.97


def test_product_types_are_learned_from_descriptions(spark, sample_tables, tmp_path):
    predictions = product_type_imputation(
        spark, sample_tables, str(tmp_path)
    ).toPandas()
    test_split = predictions[predictions.role == "test"]
    accuracy = (test_split.known_type == test_split.predicted_type).mean()
    assert accuracy > 0.85
    assert set(predictions.predicted_type) <= set(
        predictions[predictions.role == "train"].known_type
    )
    report = Journal(spark, f"{tmp_path}/report").state
    assert report == pytest.approx(
        {"test_products": len(test_split), "accuracy": accuracy}
    )


def test_predicted_types_come_only_from_training_labels(spark, tmp_path):
    descriptions = {1: "red tee", 2: "blue TEE", 3: "red jean", 7: "sock"}
    descriptions |= {8: "x " * 5000 + "jean", 9: None, None: "tee"}
    types = [
        ("1", " Tees "),
        ("1", "Tops"),
        ("2", "TEES"),
        ("2", ""),
        ("3", "Jeans"),
        ("7", "Socks"),
        ("08", "Hats"),
    ]
    tables = write_tables(
        tmp_path,
        item_master=[
            {"prd_irl_no": product, "prd_ds": text}
            for product, text in descriptions.items()
        ],
        product_attributes=[
            {"prd_irl_no": product, "product_type": label} for product, label in types
        ],
    )
    assert sorted(to_tuples(product_type_imputation(spark, tables))) == [
        (1, "tees", "train", "tees"),
        (2, "tees", "train", "tees"),
        (3, "jeans", "train", "jeans"),
        (7, "socks", "test", "tees"),
        (8, None, "unlabelled", "jeans"),
        (9, None, "unlabelled", "tees"),
    ]
