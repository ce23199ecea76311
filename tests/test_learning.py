"""Holdout tests for the models: they must perform as well as simple baselines, without data leakage."""

import math

import pytest
from pyspark.sql import functions as F

from snapledger.learning import gaps
from snapledger.learning.classifier import Classifier
from snapledger.learning.matcher import score_pairs, train_matcher
from snapledger.learning.revisions import predict_revision_risk
from snapledger.matching.ambiguous import link_ambiguous
from snapledger.operators.timeline import Timeline
from snapledger.queries import estimates
from snapledger.queries.inputs import read_stored_history
from snapledger.queries.inputs_sql import HISTORY_CTES
from snapledger.schema import HISTORY_SCHEMA as HISTORY_TABLE
from snapledger.schema import TYPES
from snapledger.sources.tables import local_table, read_table
from tests.support import to_multiset, connect_duckdb, make_history_row

TRAIN_TEST_SPLIT_SQL = f"""{HISTORY_CTES},
earlier AS (FROM live WHERE valid_from < (SELECT max(valid_from) FROM history)),
held_out AS (FROM live WHERE valid_from = (SELECT max(valid_from) FROM history))"""


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    return read_stored_history(spark, medium_dir)


@pytest.fixture(scope="module")
def latest(history):
    return history.agg(F.max("valid_from")).first()[0]


def query_result_metrics(data_dir, result_df, statement):
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.execute(f"WITH {TRAIN_TEST_SPLIT_SQL} {statement}").fetchall()


def compute_roc_auc(labels, scores):
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def collect_by_version_key(result_df, column):
    return {(row.row_hash, row.valid_from): row[column] for row in result_df.collect()}


def test_amount_estimates_beat_product_mean_baseline(spark, medium_dir):
    [(model_mae, baseline_mae)] = query_result_metrics(
        medium_dir,
        estimates.learned_missing_amounts(spark, medium_dir),
        """SELECT avg(abs(estimate - abs(h.amount))), avg(abs(mean - abs(h.amount)))
           FROM result JOIN held_out h USING (row_hash, valid_from)
           JOIN (SELECT product, avg(abs(amount)) AS mean FROM earlier GROUP BY product) USING (product)""",
    )
    assert model_mae < 0.9 * baseline_mae


def test_entity_suggestions_match_client_mode_baseline_and_are_calibrated(
    spark, medium_dir
):
    [(model_accuracy, baseline_accuracy, mean_confidence)] = query_result_metrics(
        medium_dir,
        estimates.learned_entity_deduction(spark, medium_dir),
        """SELECT avg((suggested = h.commercial_name)::INT), avg((usual = h.commercial_name)::INT), avg(confidence)
           FROM result JOIN held_out h USING (row_hash, valid_from)
           JOIN (SELECT client_id, mode(commercial_name) AS usual FROM earlier GROUP BY 1) USING (client_id)""",
    )
    assert model_accuracy > baseline_accuracy - 0.02
    assert mean_confidence == pytest.approx(model_accuracy, abs=0.1)


def test_type_probabilities_beat_description_rate_baseline(spark, medium_dir):
    [(model_brier, baseline_brier)] = query_result_metrics(
        medium_dir,
        estimates.learned_type_contradictions(spark, medium_dir),
        """SELECT avg((p_inflow - (type = 'entrada')::INT) ** 2), avg((share - (type = 'entrada')::INT) ** 2)
           FROM result JOIN (SELECT description, avg((type = 'entrada')::INT) AS share FROM earlier GROUP BY 1)
           USING (description)""",
    )
    assert model_brier < baseline_brier


def test_revision_risk_beats_product_rate_baseline(spark, medium_dir):
    rows = query_result_metrics(
        medium_dir,
        estimates.learned_revision_risk(spark, medium_dir),
        """, outcomes AS (SELECT *, coalesce(valid_to <= load_date, false) AS ended,
                                 load_date = max(load_date) OVER () AS is_last FROM previous_states)
           SELECT ended, revised, risk, (SELECT avg(o.ended::INT) FROM outcomes o
                                         WHERE NOT o.is_last AND o.product IS NOT DISTINCT FROM s.product)
           FROM result FULL JOIN (FROM outcomes WHERE is_last) s USING (row_hash, valid_from)""",
    )
    labels, revised_flags, risk_scores, baseline_scores = zip(*rows)
    assert labels == revised_flags
    assert (
        compute_roc_auc(labels, risk_scores)
        > compute_roc_auc(labels, baseline_scores) + 0.02
    )


@pytest.mark.parametrize(
    ("model", "target", "forged", "output"),
    [
        (gaps.estimate_missing_amounts, "amount", 7, "estimate"),
        (gaps.suggest_entities, "commercial_name", "forged", "suggested"),
        (gaps.flag_type_contradictions, "type", "salida", "p_inflow"),
    ],
)
def test_held_out_values_do_not_influence_predictions(
    history, latest, model, target, forged, output
):
    altered_df = history.withColumn(
        target, F.when(F.col("valid_from") == latest, forged).otherwise(F.col(target))
    )
    assert collect_by_version_key(model(altered_df), output) == pytest.approx(
        collect_by_version_key(model(history), output)
    )


def test_high_volume_account_does_not_distort_other_estimates(history):
    pooled_account_df = history.where("row_hash < '8'").withColumns(
        {
            "row_hash": F.md5("row_hash"),
            "client_id": F.lit("pooled"),
            "product": F.lit(history.agg(F.mode("product")).first()[0]),
            "amount": F.lit(5),
        }
    )
    original_estimates = collect_by_version_key(
        gaps.estimate_missing_amounts(history), "estimate"
    )
    skewed_estimates = collect_by_version_key(
        gaps.estimate_missing_amounts(history.unionByName(pooled_account_df)),
        "estimate",
    )
    assert sum(
        abs(skewed_estimates[key] - estimate)
        for key, estimate in original_estimates.items()
    ) < 0.1 * sum(original_estimates.values())


def test_high_volume_account_with_inverted_labels_is_fully_weighted(spark):
    def make_row(index):
        is_pooled = index % 3 == 0
        is_deposit = index % 2 == 0
        client_id = "pooled" if is_pooled else f"client {index}"
        movement_type = TYPES[is_deposit == is_pooled]
        return make_history_row(
            str(index),
            "INSERT",
            1 + index // 3000,
            client_id=client_id,
            description=str(is_deposit),
            type=movement_type,
        )

    scored_rows = gaps.flag_type_contradictions(
        local_table(spark, map(make_row, range(6000)), HISTORY_TABLE)
    ).collect()
    baseline_brier = 2 / 9
    assert (
        sum((row.p_inflow - (row.type == "entrada")) ** 2 for row in scored_rows) / 3000
        < baseline_brier + 0.001
    )


def test_high_cardinality_feature_gets_one_weight_per_value(spark):
    train_df = spark.range(3000).selectExpr("id", "id % 2 = 0 AS revised")
    features = {"product": F.col("id")}
    model = Classifier.fit(train_df, features, F.col("revised"), copies=5)
    assert model.weights.where("term LIKE 'product=%'").count() == 3000
    assert (
        model.predict(train_df, features, "risk", member="id")
        .where("(risk > 0.5) != revised")
        .isEmpty()
    )


def test_backtest_matches_forecast_made_before_latest_load(history, latest):
    prior_history_df = history.where(F.col("valid_from") < latest).withColumn(
        "valid_to", F.nullif("valid_to", F.lit(latest))
    )
    forecast_df = predict_revision_risk(Timeline(prior_history_df), loads_back=0)
    assert collect_by_version_key(
        predict_revision_risk(Timeline(history)), "risk"
    ) == pytest.approx(collect_by_version_key(forecast_df, "risk"))


def test_matcher_is_accurate_and_reusable_without_label_leakage(
    spark, medium_dir, history, tmp_path
):
    scored_df = estimates.learned_correction_matcher(spark, medium_dir)
    rows = query_result_metrics(
        medium_dir,
        scored_df,
        """SELECT r.same_movement, score, (o.amount IS NOT DISTINCT FROM n.amount)::INT
                  + (o.description IS NOT DISTINCT FROM n.description)::INT
                  + (o.commercial_name IS NOT DISTINCT FROM n.commercial_name)::INT
           FROM result JOIN pair_reviews r USING (review_id)
           JOIN history o ON o.row_hash = r.old_row_hash AND o.valid_from = snapshot_date
           JOIN history n ON n.row_hash = r.new_row_hash AND n.valid_from = snapshot_date
           WHERE r.same_movement IS NOT NULL""",
    )
    labels, scores, equal_field_counts = zip(*rows)
    assert (
        compute_roc_auc(labels, scores)
        > compute_roc_auc(labels, equal_field_counts) - 0.03
    )

    reviews_df = read_table(spark, medium_dir, "pair_reviews")
    expected = {row.review_id: row.score for row in scored_df.collect()}
    is_held_out = F.col("review_id").isin(list(expected))
    train_matcher(
        reviews_df.withColumn("same_movement", F.col("same_movement") != is_held_out),
        history,
        str(tmp_path),
    )
    rescored_df = score_pairs(
        reviews_df.where(is_held_out).drop("same_movement"), history, str(tmp_path)
    )
    assert {row.review_id: row.score for row in rescored_df.collect()} == pytest.approx(
        expected
    )


def test_review_queue_contains_exactly_the_unlabeled_links(spark, medium_dir, history):
    reviews_df = read_table(spark, medium_dir, "pair_reviews").where(
        "same_movement IS NOT NULL"
    )
    pair_key = ["snapshot_date", "old_row_hash", "new_row_hash"]
    unlabeled_links = {link[:3] for link in link_ambiguous(history).collect()} - set(
        to_multiset(reviews_df.select(pair_key))
    )
    queue_pdf = estimates.scored_ambiguous_links(spark, medium_dir).toPandas()
    assert to_multiset(queue_pdf[pair_key].values) == to_multiset(unlabeled_links)
    assert queue_pdf.score.between(0, 1).all()
    assert queue_pdf[queue_pdf.equal_fields == 2].score.mean() > 0.5


def test_forecast_covers_current_rows_and_approximates_historical_rate(
    spark, medium_dir
):
    [(forecast_row_count, forecast_rate, current_row_count, historical_rate)] = (
        query_result_metrics(
            medium_dir,
            estimates.unsettled_flow_forecast(spark, medium_dir),
            """SELECT sum(row_count), sum(rows_at_risk) / sum(row_count), (SELECT count(*) FROM live),
                  (SELECT avg((fate <> 'unchanged')::INT) FROM fates) FROM result""",
        )
    )
    assert forecast_row_count == current_row_count
    assert forecast_rate == pytest.approx(historical_rate, abs=0.03)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "output", "highest"),
    [
        (estimates.learned_missing_amounts, "estimate", math.inf),
        (estimates.learned_entity_deduction, "confidence", 1),
        (estimates.learned_type_contradictions, "p_inflow", 1),
        (estimates.learned_revision_risk, "risk", 1),
        (estimates.learned_correction_matcher, "score", 1),
    ],
)
def test_predictions_stay_in_range_on_edge_case_and_empty_tables(
    spark, request, tables, query, output, highest
):
    values = [
        row[output] for row in query(spark, request.getfixturevalue(tables)).collect()
    ]
    assert bool(values) == (tables == "awkward_dir")
    assert all(math.isfinite(value) and 0 <= value <= highest for value in values)


def test_models_return_defaults_without_training_data(history, latest):
    single_load_df = history.where(F.col("valid_from") == latest)
    assert set(
        collect_by_version_key(
            gaps.estimate_missing_amounts(single_load_df), "estimate"
        ).values()
    ) == {0}
    assert set(
        collect_by_version_key(
            gaps.flag_type_contradictions(single_load_df), "p_inflow"
        ).values()
    ) == {0.5}
    assert set(
        collect_by_version_key(
            gaps.suggest_entities(single_load_df), "suggested"
        ).values()
    ) == {None}
