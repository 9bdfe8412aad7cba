"""Survival, segments, kept subscribers, tariffs, calibration and the effect of reservations."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.operators import calibration as CA
from attrition.operators import extract as XT
from attrition.operators import reservation_effect as RE
from attrition.operators import retention as RT
from attrition.operators import summaries as SU
from attrition.plans import extract_jobs as J
from attrition.plans import extract_sql as Q
from attrition.plans import model_jobs as MJ
from attrition.sources import tables
from tests import support


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(J.churn_survival_by_plan, Q.CHURN_SURVIVAL_BY_PLAN_SQL), (J.charges_off_tariff, Q.CHARGES_OFF_TARIFF_SQL)]
)
def test_matches_expected_sql(spark, job, sql, data):
    base = support.dataset(data)
    support.assert_same_rows(job(spark, base), support.duck(base), sql)


def _all_segments(rows, least, top=20):
    """Every segment tried one after the other."""
    values = {i: sorted(r[i] for r in rows) for i in RT.SEGMENT_SLOTS}
    ranges = {}
    for i, v in values.items():
        cuts = sorted({next(x for x in v if sum(y <= x for y in v) >= k / 4 * len(v)) for k in (1, 2, 3)})
        edges = [None, *cuts, None]
        ranges[i] = [(a, b, {n for n, r in enumerate(rows) if (a is None or r[i] > a) and (b is None or r[i] <= b)}) for a, b in zip(edges, edges[1:])]
    churned, found = {n for n, r in enumerate(rows) if r["label"]}, []
    for size in (1, 2, 3):
        for slots in itertools.combinations(RT.SEGMENT_SLOTS, size):
            for chosen in itertools.product(*(ranges[i] for i in slots)):
                held = set.intersection(*(c[2] for c in chosen))
                if len(held) >= least:
                    lows = [c[0] for c in chosen]
                    found.append((-len(held & churned) / len(held), -len(held), list(slots), [(x is not None, x or 0.0) for x in lows], lows, [c[1] for c in chosen]))
    found.sort(key=lambda s: s[:4])
    return [(k, s[2], s[4], s[5], -s[1], -s[0], -s[0] * len(rows) / len(churned)) for k, s in enumerate(found[:top], 1)]


def test_segments_are_the_best_of_all(spark, odd):
    cleaned = XT.clean_extract(tables.extract(spark, odd))
    clean = spark.createDataFrame(cleaned.orderBy("subscriber_id", "extract_date").limit(400).collect(), cleaned.schema)
    rows = [{i: float(r[S.FEATURES[i]]) for i in RT.SEGMENT_SLOTS} | {"label": r["churn"] == "true"} for r in clean.collect() if r["churn"] in ("true", "false")]
    found = [tuple(r) for r in RT.churn_segments(clean).collect()]
    expected = _all_segments(rows, max(30, len(rows) / 100))
    assert len(found) == 20
    for a, b in zip(found, expected):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])
    assert RT.churn_segments(clean.limit(0)).count() == 0


def test_kept_subscribers_within_the_stated_error(spark, sf001, tmp_path):
    extract = tables.extract(spark, sf001)
    months = {}
    for r in extract.select("subscriber_id", F.trunc("extract_date", "month").alias("m")).distinct().collect():
        months.setdefault(r["m"], set()).add(r["subscriber_id"])
    rows = {(r["month"], r["later_month"]): r for r in J.subscribers_kept_by_month(spark, sf001).collect()}
    assert set(rows) == {(a, b) for a in months for b in months if a < b}
    for (a, b), r in rows.items():
        assert abs(r["subscribers"] - len(months[a])) <= 0.03 * len(months[a])
        assert abs(r["kept"] - len(months[a] & months[b])) <= 0.03 * len(months[a] | months[b])


def test_a_new_month_is_the_only_one_summarised(spark, sf001, tmp_path, monkeypatch):
    extract, path = tables.extract(spark, sf001), str(tmp_path / "months")
    latest = extract.agg(F.max("extract_date")).first()[0]
    SU.monthly_subscribers(extract.where(F.col("extract_date") < latest), path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").glob("month=*/*.parquet")}
    whole = SU.monthly_subscribers(extract, path)
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").glob("month=*/*.parquet")}
    assert before.items() <= after.items() and {p.parent.name for p in after.keys() - before.keys()} == {f"month={latest}"}
    assert whole.count() == extract.select("extract_date").distinct().count()
    SU.monthly_subscribers(extract, path)
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "months").glob("month=*/*.parquet")} == after


def _pooled(points):
    """Never falling fit by pooling neighbours that fall, in plain Python: the value at each distinct x."""
    blocks = []
    for x in sorted({p for p, _ in points}):
        labels = [y for p, y in points if p == x]
        blocks.append([sum(labels), len(labels), [x]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


def _line(fit, x):
    below, above = max((p for p in fit if p <= x), default=min(fit)), min((p for p in fit if p >= x), default=max(fit))
    return fit[below] if below == above or fit[below] == fit[above] else fit[below] + (fit[above] - fit[below]) * (x - below) / (above - below)


def test_calibration_is_the_best_rising_fit(spark):
    random.seed(3)
    points = [(round(x := random.random(), 2), int(random.random() < x * x)) for _ in range(800)]
    rows = spark.createDataFrame(points, "p1 double, label int").repartition(4)
    fit = _pooled(points)
    asked = spark.createDataFrame([(k / 997, 0) for k in range(-5, 1003)], "p1 double, label int")
    for r in CA.calibrate(asked, CA.fit_calibration(rows)).collect():
        inside = min(max(r["p1"], min(fit)), max(fit))
        assert r["calibrated"] == pytest.approx(_line(fit, inside), abs=1e-9)
    assert CA.fit_calibration(rows.limit(0)) is None


def test_calibration_lowers_the_error_and_is_saved(spark, sf001, tmp_path):
    tested = MJ.calibrate_churn_probability(spark, sf001, str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors["rows"] == tested.count() > 0 and errors["error_after"] < errors["error_before"]
    assert IsotonicRegressionModel.load(f"{tmp_path}/model").boundaries.size > 1


def test_a_known_effect_is_found(spark, sf001):
    """Made-up subscribers: heavy users reserve and churn more often; a reservation lowers churn by 0.2."""
    random.seed(5)
    first, second = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    model = tables.extract(spark, sf001).where(F.col("churn") == "False").dropna().first().asDict()
    rows, reserved = [], []
    for i in range(6000):
        minutes = random.uniform(50, 350)
        treated = random.random() < minutes / 500
        churns = random.random() < 0.3 + minutes / 1000 - 0.2 * treated
        usage = model | {"subscriber_id": i, "total_day_minutes": minutes}
        rows += [usage | {"extract_date": first, "churn": "False"}, usage | {"extract_date": second, "churn": str(churns)}]
        if treated:
            reserved.append((i, i, "TX", dt.datetime(2026, 1, random.randint(1, 31), 12), "web", "done", None))
    found = RE.reservation_effect(spark.createDataFrame(rows, S.EXTRACT_SCHEMA), spark.createDataFrame(reserved, S.RESERVATION_SCHEMA))
    found = found.collect()
    assert len(found) == len(reserved) and len({r["subscriber_id"] for r in found}) == len(reserved)
    assert found[0]["low"] < -0.2 < found[0]["high"] and found[0]["high"] - found[0]["low"] < 0.15
    treated = {r[0] for r in reserved}
    assert not treated & {r["control_id"] for r in found}
    minutes = {r["subscriber_id"]: r["total_day_minutes"] for r in rows}
    gap = sum(minutes[r["subscriber_id"]] - minutes[r["control_id"]] for r in found) / len(found)
    assert abs(gap) < 5


def test_no_reservation_gives_no_pairs(spark, odd):
    assert RE.reservation_effect(tables.extract(spark, odd), tables.reservations(spark, odd).limit(0)).count() == 0


def test_nearest_controls_across_bands(spark):
    """Each treated unit gets the control nearest by log-odds, also where whole bands lack controls."""
    random.seed(7)
    day = dt.date(2026, 1, 1)
    units = [(i, day, day + dt.timedelta(31 * (1 + i % 2)), random.gauss(0, 1), float(random.random() < 0.97), i % 3 == 0) for i in range(1500)]
    schema = "subscriber_id long, extract_date date, next_date date, odds double, treated double, churned boolean"
    found = RE.nearest_controls(spark.createDataFrame(units, schema)).collect()
    assert len(found) == sum(u[4] == 1 for u in units)
    odds = {u[0]: u[3] for u in units}
    for r in found:
        nearest = min(abs(u[3] - odds[r["subscriber_id"]]) for u in units if u[4] == 0 and u[2] == r["next_date"])
        assert abs(odds[r["control_id"]] - odds[r["subscriber_id"]]) == pytest.approx(nearest)


def test_a_corrected_repeated_row_is_merged(spark, sf001, tmp_path):
    row = tables.extract(spark, sf001).dropna().first().asDict()
    both = lambda minutes: spark.createDataFrame([row | {"total_day_minutes": minutes}] * 2, S.EXTRACT_SCHEMA)
    for name, minutes in (("old", 100.0), ("new", 200.0)):
        both(minutes).write.parquet(f"{tmp_path}/{name}/subscriber_usage.parquet")
        snapshot = J.latest_subscriber_snapshot(spark, f"{tmp_path}/{name}", f"{tmp_path}/snapshot")
        assert [r["total_day_minutes"] for r in snapshot.collect()] == [minutes]
