"""Tests for publishing catalog tables and for the SQL implementation of stage 3 (scoring)."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from fractions import Fraction

import pytest

from basketkin import (
    Database,
    Limits,
    ModelTag,
    count_model,
    load_counts,
    score_model,
    tag_model,
)
from basketkin.operators import scoring
from basketkin.session import clone_session
from basketkin.sources.database import PAIRS_PER_BUCKET, compute_bucket_count
from basketkin.sql.scripts import install_functions, score_in_sql
from tests import naive
from tests.support import LINE_SCHEMA, get_physical_plan, rows_of, table
from tests.test_scoring import SCORE_COLUMNS, SHOPPERS, VALID_COUNTS, stored

ALL_REASON_LINES = [
    (store, product, customer, basket_id, week)
    for customer, baskets in enumerate(
        history for count, history in SHOPPERS for _ in range(count)
    )
    for basket_id, basket in enumerate(baskets)
    for product, store, week in basket
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    database = Database(spark, "shop", tmp_path_factory.mktemp("shop"))
    model = count_model(table(spark, ALL_REASON_LINES, LINE_SCHEMA))
    database.publish_counts(tag_model(model, ModelTag(7)), buckets=4)
    database.publish_scores(score_model(database.counts()))
    install_functions(database)
    return database


def assert_first_join_needs_no_shuffle(database: Database) -> None:
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    counts = Database(clone_session(database.spark, conf), database.name).counts()
    plan = get_physical_plan(scoring.enrich_pairs(counts), "simple")
    first_join = re.search(r"(?s).*SortMergeJoin(.*?FileScan.*?FileScan[^\n]*)", plan)[
        1
    ]
    assert first_join.count("Bucketed: true") == 2 and "Exchange" not in first_join


def test_published_tables_are_readable_by_name_from_new_session(spark, shop):
    def run_query(statement: str) -> list[tuple]:
        return rows_of(spark.newSession().sql(statement).drop("model_id", "model_desc"))

    assert run_query("FROM shop.totals") == [naive.totals(ALL_REASON_LINES)]
    assert run_query("FROM shop.products") == naive.products(ALL_REASON_LINES)
    assert run_query("FROM shop.pairs") == naive.pairs(ALL_REASON_LINES)
    unique_pairs_sql = f"SELECT {', '.join(SCORE_COLUMNS)} FROM shop.scores WHERE product_a < product_b"
    assert run_query(unique_pairs_sql) == naive.scores(ALL_REASON_LINES)


def test_bucketed_join_on_first_product_avoids_shuffle(shop):
    assert_first_join_needs_no_shuffle(shop)


def test_attach_registers_tables_from_existing_folder(spark, shop):
    restored = Database(spark, "shop_later", shop.path)
    assert restored.attach() == ["totals", "products", "pairs", "scores"]
    assert rows_of(score_model(restored.counts())) == rows_of(shop.table("scores"))
    assert_first_join_needs_no_shuffle(restored)


def test_republish_overwrites_only_owned_tables(spark, tmp_path):
    database = Database(spark, "republished", tmp_path)
    spark.range(1).write.saveAsTable("republished.theirs", path=f"{tmp_path}/scores")
    database.publish_counts(stored(spark, [VALID_COUNTS] * 3))
    latest = stored(spark, [VALID_COUNTS | {"totals": None}])
    database.publish_counts(latest)
    for actual in (database.counts(), load_counts(spark, tmp_path)):
        assert [*map(rows_of, actual.tables().values())] == [
            *map(rows_of, latest.tables().values())
        ]
    with pytest.raises(FileExistsError):
        database.publish_scores(score_model(latest))
    assert rows_of(database.table("theirs")) == [(0,)]
    with pytest.raises(ValueError):
        Database(spark, "two words")


def test_managed_table_with_same_name_is_not_overwritten(spark, shop, tmp_path):
    spark.sql(f"CREATE DATABASE shared LOCATION '{tmp_path}/warehouse'")
    names = ("scores", "explained_scores")
    database = Database(spark, "shared", tmp_path / "ours")
    for name in names:
        spark.range(1).write.saveAsTable(f"shared.{name}")
    operations = (
        Database(spark, "shared", shop.path).attach,
        lambda: database.publish_scores(shop.table("scores")),
        lambda: score_in_sql(database),
    )
    for operation in operations:
        with pytest.raises(FileExistsError):
            operation()
    assert [rows_of(database.table(name)) for name in names] == [[(0,)], [(0,)]]
    assert (
        not spark.catalog.tableExists("shared.totals") and not database.folder().tables
    )


def test_bucket_count_scales_with_pair_count():
    assert [
        compute_bucket_count(n * PAIRS_PER_BUCKET) for n in (0, 7, 100, 10**9)
    ] == [8, 8, 128, 65_536]


def test_sql_functions_return_all_reason_codes_without_python_udfs(spark, shop):
    scores = spark.newSession().sql("""SELECT product_a, product_b,
            shop.similarity_index(customers_both, customers_a, customers_b, total_customers,
                stores_both, stores_a, stores_b) AS similarity,
            shop.role_index(baskets_both, baskets_a, baskets_b, baskets_any, weeks_both, weeks_a,
                weeks_b, customers_both, customers_a, customers_b, stores_both) AS role
        FROM shop.usable_pairs""")
    actual = rows_of(scores)
    assert actual == naive.scores(ALL_REASON_LINES) and {-1, -2, -3, -4} <= {
        row[3] for row in actual
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scores))
    flags = "shop.few_observed_baskets(11), shop.few_observed_baskets(11, role_baskets => 11)"
    assert tuple(
        spark.sql(f"SELECT {flags}, shop.week_factor(52, 52, 60, 0)").first()
    ) == (0, 1, 1)


def test_sql_ratio_functions_are_exact_for_64_bit_counts(spark, shop):
    rng, rows, expected = random.Random(0), [], []
    while len(rows) < 1500:
        a, b, c, d, e = (
            rng.randint(1, 2 ** rng.choice([3, 17, 40, 63]) - 1) for _ in range(5)
        )
        ratio = Fraction(a * b * c, d * e)
        boundary = int(ratio) + rng.randrange(2)
        if max(boundary, 100 * boundary // ratio) < 2**63:
            rows.append((len(rows), boundary, a, b, c, d, e))
            expected.append((rows[-1][0], ratio <= boundary, 100 * boundary // ratio))
    counts = table(
        spark, rows, ", ".join(f"{name} long" for name in ("n", "near", *"abcde"))
    )
    exprs = (
        "shop.ratio_at_most(a, b, c, d, e, near) few",
        "shop.ratio_index(near, a, b, c, d, e) i",
    )
    assert rows_of(counts.selectExpr("n", *exprs)) == expected
    with pytest.raises(Exception, match="INDEX_OVERFLOW"):
        spark.sql(f"SELECT shop.ratio_index({10**9}, 1, 1, 1, {10**9}, 1500)").collect()


def test_sql_scoring_matches_dataframe_api_with_custom_limits_and_skips_invalid_counts(
    spark, tmp_path
):
    rng = random.Random(1)

    def generate_counts(size: int) -> tuple:
        return tuple(rng.choices([-1, 0, 1, 2, 3, 11], [1, 4, 9, 9, 9, 9], k=size))

    models = [
        VALID_COUNTS | {"b": None},
        VALID_COUNTS | {"totals": None},
        VALID_COUNTS | {"pair": (2, 1, *[9] * 7)},
    ]
    for _ in range(400):
        marginal_counts = {name: generate_counts(4) for name in ("totals", "a", "b")}
        models.append(marginal_counts | {"pair": (1, 2, *generate_counts(7))})
    database = Database(spark, "rescored", tmp_path / "it's here")
    limits = Limits(1, 2, 3, 0)
    database.publish_counts(stored(spark, models))
    install_functions(database)
    score_in_sql(database, replace(limits, week_offset=1))
    actual = score_in_sql(database, limits)
    reference_df = scoring.pair_expectations(
        scoring.score_pairs(database.counts(), limits), 0
    )
    reference_df = scoring.reliability_flags(reference_df, limits)
    expected = rows_of(
        scoring.mirror_pairs(reference_df, ["model_id"], actual.columns[3:])
    )
    assert len(expected) > 100 and rows_of(actual) == [*map(pytest.approx, expected)]
    assert spark.catalog.currentDatabase() == "default"
