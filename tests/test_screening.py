"""All names in these tests are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, transform, when

from ledgersift.functions.dates import Period
from ledgersift.plans.screening import alerts, queries, replays, scoring
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.sqltext import load_sql
from tests.comparison import to_row_multiset, run_sql
from tests.support import collect_as_dict, get_executed_plan, rows

MORNING, NOON, EVENING = (datetime(2026, 7, 1, hour) for hour in (6, 12, 18))
REPLAY_PAIR = replays.Replays(
    Period(MORNING, NOON), Period(NOON, EVENING), suffix_length=3
)


@pytest.fixture(scope="module")
def replayed(make_tables):
    def make_message(created, reference, *hits):
        hit_records = [
            {"detected_name": name, "entity_no": entity_no} for name, entity_no in hits
        ]
        return {"created": created, "reference": reference, "hits": hit_records}

    messages = [
        make_message(MORNING, "same001", ("Acme\r\n ", 1), ("Acme", 1)),
        make_message(NOON, "SAME002 ", ("ACME", 1)),
        make_message(MORNING, "clean001"),
        make_message(NOON, "clean002"),
        make_message(MORNING, "moved001", ("Acme", 1)),
        make_message(NOON, "moved002", ("Acme", 2)),
        make_message(MORNING, "lost001"),
        make_message(NOON, "extra002", ("Acme", 1)),
        make_message(EVENING, "too late002"),
        make_message(NOON, " "),
    ]
    return make_tables(payment_message=messages)["payment_message"]


def test_replay_comparison_ignores_reference_suffixes(replayed):
    assert rows(replays.one_sided_hits(replayed, REPLAY_PAIR)) == [
        ("EXTRA", "ACME", 1, "B"),
        ("LOST", "", None, "A"),
        ("MOVED", "ACME", 1, "A"),
        ("MOVED", "ACME", 2, "B"),
    ]
    assert rows(
        replays.classify_entity_changes(replayed, REPLAY_PAIR),
        "base_reference",
        "status",
    ) == [
        ("CLEAN", "IDENTICAL"),
        ("EXTRA", "NEW"),
        ("LOST", "MISSING"),
        *[("MOVED", "CHANGED")] * 2,
        ("SAME", "IDENTICAL"),
    ]


def test_diff_hits_prunes_nested_fields_and_uses_one_scan_and_shuffle(replayed):
    plan = get_executed_plan(replays.one_sided_hits(replayed, REPLAY_PAIR))
    assert "hits:array<struct<detected_name:string,entity_no:bigint>>" in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_diff_hits_is_empty_for_identical_runs(replayed):
    assert (
        rows(
            replays.one_sided_hits(
                replayed, replays.Replays(REPLAY_PAIR.a, REPLAY_PAIR.a)
            )
        )
        == []
    )


def test_every_submitted_reference_is_published(replayed, warehouse):
    replays.publish_results(replayed, REPLAY_PAIR, warehouse)
    reference_counts_df = warehouse.read(replays.REFERENCES).groupBy("run").count()
    summary_df = warehouse.read(replays.SUMMARY)
    assert (
        rows(reference_counts_df)
        == rows(summary_df, "run", "total")
        == [("A", 4), ("B", 5)]
    )


def close_enough(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_term_reach_approximates_exact_counts(spark, any_dir):
    exact_rows = sorted(to_row_multiset(run_sql(load_sql("exact_term_reach"), any_dir)))
    estimated_rows = rows(queries.alert_term_reach_approx(spark, any_dir))
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert all(map(close_enough, actual[2:], expected[2:]))


def test_term_reach_is_within_tolerance_at_high_cardinality(spark):
    hit_expr = "named_struct('term', 't' || id % 5, 'detected_name', 'n' || id, 'entity_no', id % 5000)"
    created_expr = "timestamp_ntz'2026-06-09' AS created"
    messages_df = spark.range(500_000).selectExpr(
        created_expr, f"array({hit_expr}) AS hits"
    )
    for _, hit_count, name_count, entity_count in rows(
        alerts.estimate_term_reach(messages_df, queries.LAST_MONTH)
    ):
        assert hit_count == 100_000
        assert close_enough(name_count, hit_count) and close_enough(entity_count, 1000)


def test_latency_percentiles_are_within_rank_tolerance(spark, any_dir):
    high_volume_df = spark.range(60_000).selectExpr(
        "timestamp_ntz'2020-01-01' AS created", "pmod(hash(id), 99999) AS elapsed_ms"
    )
    messages_df = SourceTables(spark, any_dir)["payment_message"].unionByName(
        high_volume_df, True
    )
    latencies_by_group = defaultdict(list)
    for created, message_type, elapsed_ms in rows(
        messages_df, "created", "message_type", "elapsed_ms"
    ):
        if created is not None and elapsed_ms is not None:
            latencies_by_group[created.date(), message_type].append(elapsed_ms)
    actual = rows(alerts.estimate_latency_percentiles(messages_df))
    assert len(actual) == len(latencies_by_group)
    for day, message_type, count, max_latency, *estimates in actual:
        latencies = sorted(latencies_by_group[day, message_type])
        assert (count, max_latency, estimates) == (
            len(latencies),
            latencies[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = (
                rank
                for rank, latency in enumerate(latencies, start=1)
                if latency == estimate
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_alert_model_meets_holdout_auc_without_label_leakage(
    spark, data_root, warehouse
):
    messages_df = SourceTables(spark, data_root / "sf0.1")["payment_message"]
    holdout_period = Period.days(date(2026, 6, 21), date(2026, 6, 30))
    reported_auc = scoring.train_and_score(messages_df, holdout_period, warehouse)
    scored_rows = rows(warehouse.read(scoring.SCORES))
    pos_scores = [score for *_, verdict, score in scored_rows if verdict == "TRUE_HIT"]
    neg_scores = [score for *_, verdict, score in scored_rows if verdict == "FALSE_HIT"]
    auc = (
        sum((p > n) + (p == n) / 2 for p, n in product(pos_scores, neg_scores))
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc > 0.85 and reported_auc == pytest.approx(auc, abs=0.005)

    loaded_model = scoring.AlertModel.load(warehouse)
    rescored_df = loaded_model.score(
        scoring.explode_alerts(messages_df.filter(holdout_period.contains("created")))
    )
    assert rows(rescored_df, "message_key", "hit_no", "verdict", "score") == scored_rows

    relabelled_hits = transform(
        "hits", lambda hit: hit.withField("verdict", lit("TRUE_HIT"))
    )
    hits = when(holdout_period.contains("created"), relabelled_hits).otherwise(
        col("hits")
    )
    scoring.train_and_score(
        messages_df.withColumn("hits", hits), holdout_period, warehouse
    )
    relabelled_scores = [score for *_, score in rows(warehouse.read(scoring.SCORES))]
    assert relabelled_scores == pytest.approx(
        [score for *_, score in scored_rows], abs=1e-6
    )


@pytest.mark.parametrize("verdicts", [[], ["FALSE_HIT", None], ["TRUE_HIT"]])
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, make_tables, verdicts
):
    training_hits = [
        {"verdict": verdict, "detected_name": "a", "list_name": "a"}
        for verdict in verdicts
    ]
    holdout_hits = [
        {"detected_name": "a", "list_name": "a"},
        {"detected_name": "b"},
        None,
    ]
    tables = make_tables(
        payment_message=[
            {"message_key": 1, "created": datetime(2026, 6, 1), "hits": training_hits},
            {"message_key": 2, "created": datetime(2026, 6, 25), "hits": holdout_hits},
        ]
    )
    warehouse = Warehouse.scratch(spark)
    messages_df = tables["payment_message"]
    assert (
        scoring.train_and_score(messages_df, queries.LAST_TEN_DAYS, warehouse) is None
    )
    scores = collect_as_dict(warehouse.read(scoring.SCORES), "hit_no", "score")
    assert 0 < scores[1] == scores[2] == scores[3] < 1
