"""Test sketches against exact aggregates, and models against held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor

import pytest

from shiftledger.models.headcount import forecast_facility_headcount
from shiftledger.models.punch_direction import infer_punch_direction
from shiftledger.models.session_length import predict_missing_checkouts
from shiftledger.models.unusual_days import score_unusual_days
from shiftledger.models.work_patterns import cluster_work_patterns
from shiftledger.queries import estimates, timesheets_sql
from shiftledger.queries.common_sql import (
    DOOR_SIDE,
    IS_WORK_ROW,
    LOCAL_DATE,
    LOCAL_MONTH,
    UTC_OFFSET,
    hours_between_sql,
)
from shiftledger.reports.estimates import approx_busiest_badges
from shiftledger.sources.tables import HOLIDAY_LINES, LEDGER, PUNCHES, TableFolder
from tests.support import (
    at,
    make_df,
    collect_rows,
    run_sql,
    collect_sql_rows,
    write_tables,
)

SESSION_HOURS = hours_between_sql("check_in", "check_out")
IS_COMPLETE = f"{IS_WORK_ROW} AND {SESSION_HOURS} > 0 AND {SESSION_HOURS} <= 24"


def test_distinct_persons_are_within_tolerance_and_punch_counts_exact(
    spark, either_dir
):
    grains = [
        "'facility_day', facility, log_date_time::DATE",
        "'facility_month', facility, date_trunc('month', log_date_time)::DATE",
        "'month', NULL, date_trunc('month', log_date_time)::DATE",
    ]
    sql = " UNION ALL ".join(
        f"""SELECT {grain}, count(*), count(DISTINCT person_id) FROM punches
            WHERE person_id IS NOT NULL AND log_date_time IS NOT NULL AND facility IS NOT NULL GROUP BY ALL"""
        for grain in grains
    )
    exact = {row[:4]: row[4] for row in collect_sql_rows(sql, either_dir)}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_distinct_persons(spark, either_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_quantile_rank_error_is_within_half_a_percent(spark, either_dir):
    sql = f"""SELECT facility, {LOCAL_MONTH}, list_sort(list({SESSION_HOURS})) FROM ledger
                    WHERE {IS_WORK_ROW} AND check_out > check_in GROUP BY ALL"""
    strata = {row[:2]: row[2] for row in collect_sql_rows(sql, either_dir)}
    estimated = collect_rows(estimates.approx_session_quantiles(spark, either_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        stratum: len(durations) for stratum, durations in strata.items()
    }
    for facility, month, count, *quantiles in estimated:
        durations = strata[facility, month]
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((q - 0.005) * count), 1)
            max_rank = min(ceil((q + 0.005) * count), count)
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_busiest_badges_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    badge_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 > 6 THEN -3 ELSE id END AS person_id"
    punches = spark.range(200_000, numPartitions=70).selectExpr(
        badge_expr, "'Site A' AS facility"
    )
    busiest_df = approx_busiest_badges(punches)
    assert dict(
        collect_rows(busiest_df, "person_id", "estimated_punches")
    ) == pytest.approx({-1: 2000, -3: 60_000}, abs=500)
    assert set(collect_rows(busiest_df, "facility_punches")) == {(200_000,)}


def test_busiest_badges_agree_with_exact_counts(spark, either_dir):
    sql = """SELECT facility, person_id, (sum(count(*)) OVER (PARTITION BY facility))::BIGINT, count(*)
                   FROM punches WHERE facility IS NOT NULL AND person_id IS NOT NULL GROUP BY facility, person_id"""
    exact = {row[:3]: row[3] for row in collect_sql_rows(sql, either_dir)}
    heavy_hitters = collect_rows(estimates.approx_busiest_badges(spark, either_dir))
    estimated = {
        (facility, person_id, total): count
        for facility, person_id, count, total in heavy_hitters
    }
    assert {badge for badge, count in exact.items() if count >= 0.01 * badge[2]} <= set(
        estimated
    )
    for badge, count in estimated.items():
        assert abs(count - exact[badge]) <= 0.005 * badge[2] <= exact[badge]


def test_predicted_hours_outperform_training_median_baseline(spark, data_dir):
    predictions = estimates.predict_missing_checkouts(spark, data_dir)
    scoring_filter = f"{IS_COMPLETE} AND check_in >= DATE '2024-01-08' OR {IS_WORK_ROW} AND check_out IS NULL"
    expected = collect_sql_rows(
        f"SELECT id, {SESSION_HOURS} FROM ledger WHERE {scoring_filter} ORDER BY id",
        data_dir,
    )
    assert collect_rows(predictions, "id", "actual_hours") == expected

    ((median,),) = collect_sql_rows(
        f"SELECT median({SESSION_HOURS}) FROM ledger WHERE {IS_COMPLETE} AND NOT ({scoring_filter})",
        data_dir,
    )
    scored = predictions.toPandas()
    assert scored.predicted_hours.between(0, 24, inclusive="right").all()
    mae, baseline_mae = (
        (pred - scored.actual_hours).abs().mean()
        for pred in (scored.predicted_hours, median)
    )
    assert mae < 0.5 * baseline_mae


def test_held_out_check_outs_do_not_leak_into_predictions(spark, odd_dir):
    ledger = TableFolder(spark, odd_dir).read(LEDGER)
    cutoff = date(2024, 1, 8)
    masked_ledger = ledger.selectExpr(
        "* EXCEPT (check_out)",
        f"IF(check_in < '{cutoff}', check_out, NULL) AS check_out",
    )
    preds, masked_preds = (
        set(
            collect_rows(predict_missing_checkouts(df, cutoff), "id", "predicted_hours")
        )
        for df in (ledger, masked_ledger)
    )
    assert set() < preds <= masked_preds


def test_predicted_hours_default_to_a_working_day_without_training_data(spark):
    ledger = make_df(
        spark, LEDGER, [(1, 1, at("04:00")), (2, 1, at("06:00"), at("07:00"))]
    )
    assert collect_rows(predict_missing_checkouts(ledger, date(2024, 1, 8))) == [
        (1, None, 8),
        (2, 1, 8),
    ]


def test_inferred_direction_accuracy_exceeds_90_percent(spark, data_dir):
    predictions = estimates.infer_punch_direction(spark, data_dir)
    sql = f"""
        SELECT id, nullif({DOOR_SIDE}, 'other') = 'IN' AS actual FROM punches
        WHERE person_id IS NOT NULL AND log_date_time IS NOT NULL AND data_source IN ('MSSQL', 'MSACCESS')
          AND (actual IS NOT NULL AND log_date_time >= DATE '2024-01-15' OR coalesce(direction, '') = '') ORDER BY id"""
    assert collect_rows(predictions, "punch_id", "actual_in") == collect_sql_rows(
        sql, data_dir
    )
    scored = predictions.toPandas()
    assert scored.in_probability.between(0, 1).all()
    held_out = scored.dropna()
    assert ((held_out.in_probability >= 0.5) == held_out.actual_in).mean() > 0.9


def test_direction_label_does_not_leak_into_its_prediction(spark):
    def predict_in_probability(history, direction):
        events = [
            *zip(("01-02 09:00", "01-02 17:00"), history, strict=True),
            ("09:00", direction),
            ("17:00", "out"),
        ]
        punches = make_df(
            spark,
            PUNCHES,
            [
                (n, at(time), 7, None, label, "MSSQL")
                for n, (time, label) in enumerate(events)
            ],
        )
        return collect_rows(
            infer_punch_direction(punches, date(2024, 1, 8)),
            "punch_id",
            "in_probability",
        )[0][1]

    assert (
        predict_in_probability(("in", "out"), "in")
        == predict_in_probability(("in", "out"), "out")
        > 0.5
    )
    assert predict_in_probability(("out", "out"), "in") == 0.5


@pytest.mark.parametrize(
    ("starts", "clusters"), [([9.0], 1), ([9.0] * 3, 1), ([9.0, 9.0, 22.0], 2)]
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, starts, clusters):
    features = make_df(
        spark,
        "start_hour double, span_hours double",
        [(start, 8.0) for start in starts],
    )
    assert (
        len(set(collect_rows(cluster_work_patterns(features), "cluster_no")))
        == clusters
    )


def test_forecast_outperforms_facility_mean_baseline(spark, data_dir):
    sql = """SELECT facility, log_date_time::DATE AS day, count(DISTINCT person_id) FROM punches
                   WHERE data_source = 'MSSQL' AND facility IS NOT NULL AND person_id IS NOT NULL
                     AND day >= DATE '2023-12-01' GROUP BY ALL"""
    actual, means = Counter(), defaultdict(float)
    for facility, day, headcount in collect_sql_rows(sql, data_dir):
        actual[facility, day] = headcount
        if day <= date(2024, 1, 17):
            means[facility] += headcount / 48

    forecast = collect_rows(estimates.forecast_facility_headcount(spark, data_dir))
    days = [date(2024, 1, day) for day in range(18, 32)]
    assert [row[:3] for row in forecast] == [
        (site, day, actual[site, day]) for site in sorted(means) for day in days
    ]
    error = sum(abs(predicted - headcount) for _, _, headcount, predicted in forecast)
    assert error < 0.4 * sum(
        abs(means[site] - headcount) for site, _, headcount, _ in forecast
    )


def test_first_holiday_forecast_falls_back_to_other_non_working_days(spark):
    week = [at("01-08 09:00") + timedelta(days=n) for n in range(7)]
    visits = [
        (day, person_id)
        for day in week
        for person_id in range(1 if day.weekday() > 4 else 10)
    ]
    punches = make_df(
        spark,
        PUNCHES,
        [(n, *visit, None, "in", "MSSQL", "Site B") for n, visit in enumerate(visits)],
    )
    holidays = make_df(spark, HOLIDAY_LINES, [(1, date(2024, 1, 16))])
    forecast = forecast_facility_headcount(
        punches, holidays, date(2024, 1, 8), date(2024, 1, 14), days_ahead=2
    )
    assert collect_rows(forecast, "forecast_date", "predicted_headcount") == [
        (date(2024, 1, 15), 10),
        (date(2024, 1, 16), 1),
    ]


def test_outliers_from_employee_baseline_rank_first(spark):
    baseline = [(4, 8, "Site A"), (9, 13, "Site A")]
    anomalies = {
        3: ("hours", [(4, 5, "Site A"), (6, 7, "Site A")]),
        9: ("start", [(9, 13, "Site A"), (14, 18, "Site A")]),
        15: ("breaks", [(4, 8, "Site A"), (13, 17, "Site A")]),
        21: ("site", [(4, 8, "Site C"), (9, 13, "Site C")]),
    }
    sessions = [
        (1, day, *session)
        for day in range(30)
        for session in anomalies.get(day, (None, baseline))[1]
    ]
    sessions += [(2, day, 16, 18, "Site C") for day in range(30)] + [
        (3, 0, 4, 5, "Site A")
    ]
    ledger = [
        (
            n,
            employee_id,
            *(
                at("01-01 00:00") + timedelta(day, minutes=day % 7, hours=h)
                for h in bounds
            ),
            None,
            None,
            None,
            site,
        )
        for n, (employee_id, day, *bounds, site) in enumerate(sessions)
    ]
    scored = score_unusual_days(make_df(spark, LEDGER, ledger))
    assert collect_rows(scored, "score_rank", "unusual") == [
        (rank, rank <= 4) for rank in range(1, 61)
    ]
    assert collect_rows(
        scored.where("unusual"), "employee_id", "local_date", "main_reason"
    ) == [(1, date(2024, 1, 1 + day), reason) for day, (reason, _) in anomalies.items()]


def test_unusual_day_scores_match_per_employee_reference(spark, odd_dir):
    sql = f"""
        SELECT * FROM ({timesheets_sql.PRESENCE_AND_BREAKS}) JOIN (
            SELECT employee_id, {LOCAL_DATE} AS local_date,
                   epoch((min(check_in) + {UTC_OFFSET})::TIME) / 3600 AS start_hour,
                   first(facility ORDER BY facility IS NULL, check_out - check_in DESC, facility DESC) AS site
            FROM ledger WHERE {IS_WORK_ROW} AND check_out > check_in GROUP BY ALL
        ) USING (employee_id, local_date) QUALIFY count(*) OVER (PARTITION BY employee_id) >= 5"""
    expected = {}
    for employee_id, days in run_sql(sql, odd_dir).to_pandas().groupby("employee_id"):
        site_counts = days.site.map(days.site.value_counts())
        squared_scores = (site_counts.max() / site_counts - 1).fillna(0)
        for feature in ("start_hour", "presence_hours", "break_hours"):
            q1, median, q3 = days[feature].quantile([0.25, 0.5, 0.75])
            deviation = (
                (days[feature] - median + 12) % 24 - 12
                if feature == "start_hour"
                else days[feature] - median
            )
            squared_scores += (deviation / max((q3 - q1) / 1.349, 0.5)) ** 2
        expected |= {
            (employee_id, day): squared**0.5
            for day, squared in zip(days.local_date, squared_scores, strict=True)
        }

    ranked = collect_rows(
        estimates.score_unusual_days(spark, odd_dir),
        "score_rank",
        "score",
        "employee_id",
        "local_date",
    )
    assert {row[2:]: row[1] for row in ranked} == pytest.approx(expected)
    assert [row[1] for row in ranked] == sorted(
        (row[1] for row in ranked), reverse=True
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_persons,
        estimates.approx_session_quantiles,
        estimates.approx_busiest_badges,
        estimates.predict_missing_checkouts,
        estimates.infer_punch_direction,
        estimates.cluster_work_patterns,
        estimates.forecast_facility_headcount,
        estimates.score_unusual_days,
    ],
)
def test_estimates_handle_edge_case_and_empty_tables(spark, odd_dir, tmp_path, query):
    assert query(spark, odd_dir).collect()
    assert not query(spark, write_tables(tmp_path, {})).collect()
