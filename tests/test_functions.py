"""Small hand-built inputs, odd rows included, for the column functions and record operators."""

import math

from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators import records as R
from attrition.operators import reports as RP

# Wire names are written out so each payload reads like a landed message.
GOOD = (
    '{"State": "KS", "Account length": 128, "Area code": 415, "International plan": "no", '
    '"Voice mail plan": "yes", "Number vmail messages": 25, "Total day minutes": 265.1, '
    '"Total day calls": 110, "Total day charge": 45.07, "Total eve minutes": 197.4, "Total eve calls": 99, '
    '"Total eve charge": 16.78, "Total night minutes": 244.7, "Total night calls": 91, '
    '"Total night charge": 11.01, "Total intl minutes": 10.0, "Total intl calls": 3, '
    '"Total intl charge": 2.7, "Customer service calls": 1, "Churn": "False"}'
)


def _with(old: str, new: str) -> str:
    assert old in GOOD
    return GOOD.replace(old, new)


def _decode(spark, payloads):
    rows = [(i, p.encode("utf-8") if p is not None else None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    return {r["offset"]: r for r in R.decode_records(df).collect()}


def test_decode_edge_cases(spark):
    payloads = [
        GOOD,
        _with('"Account length": 128', '"Account length": 128.0'),
        _with('"Account length": 128', '"Account length": "128"'),
        _with('"Account length": 128', '"Account length": 3000000000'),
        _with('"Account length": 128', '"account length": 128'),
        _with('"Total day minutes": 265.1', '"Total day minutes": NaN'),
        _with('"Total day minutes": 265.1', '"Total day minutes": Infinity'),
        _with('"Total day minutes": 265.1', '"Total day minutes": "265.1"'),
        _with('"Churn": "False"', '"Churn": true'),
        _with('"State": "KS"', '"State": null, "Extra": {"deep": [1, 2]}'),
        GOOD[:80],
        "",
        "[" + GOOD + "]",
        None,
    ]
    got = _decode(spark, payloads)
    assert got[0]["account_length"] == 128 and got[0]["total_day_minutes"] == float.fromhex("0x1.09199ap+8")
    assert got[0]["state"] == "KS" and got[0]["churn"] == "False"
    for i in (1, 2, 3, 4):
        assert got[i]["account_length"] is None and got[i]["state"] == "KS"
    assert math.isnan(got[5]["total_day_minutes"])
    assert got[6]["total_day_minutes"] == math.inf
    assert got[7]["total_day_minutes"] is None
    assert got[8]["churn"] == "true"
    assert got[9]["state"] is None and got[9]["area_code"] == 415
    for i in (10, 11, 12, 13):
        assert all(got[i][c] is None for c in S.RECORD_COLUMNS), i


def test_clean_keeps_infinity_drops_nan_and_encodes_plans(spark):
    payloads = [
        GOOD,
        _with('"Total day minutes": 265.1', '"Total day minutes": NaN'),
        _with('"Total day minutes": 265.1', '"Total day minutes": Infinity'),
        _with('"International plan": "no"', '"International plan": null'),
        _with('"Voice mail plan": "yes"', '"Voice mail plan": "Yes"'),
        _with('"Churn": "False"', '"Churn": null'),
        _with('"Churn": "False"', '"Churn": "Tr.ue!"'),
        _with('"Churn": "False"', '"Churn": "..."'),
    ]
    rows = [(i, p.encode("utf-8")) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    cleaned = {r["offset"]: r for r in R.clean_records(R.decode_records(df)).collect()}
    assert set(cleaned) == {0, 2, 3, 4, 6, 7}
    assert cleaned[0]["voice_mail_plan"] == 1 and cleaned[4]["voice_mail_plan"] == 0
    assert cleaned[3]["international_plan"] == 0
    assert cleaned[6]["churn"] == "true" and cleaned[7]["churn"] == ""
    lenient = {r["offset"]: r for r in R.clean_records(R.decode_records(df), ignore_case=True, require_label=False).collect()}
    assert set(lenient) == {0, 2, 3, 4, 5, 6, 7}
    assert lenient[4]["voice_mail_plan"] == 1


def test_json_encode_round_trip_with_nulls(spark):
    rows = [
        ("KS", 128, 415, "no", " yes", 25, 265.1, 110, 45.07, 197.4, 99, 16.78, 244.7, 91, 11.01, 10.0, 3, 2.7, 1, "False"),
        (None, None, None, None, None, None, float("nan"), None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    schema = ", ".join(f"{c} {t.simpleString()}" for _, c, t in S.WIRE_FIELDS)
    df = spark.createDataFrame(rows, schema)
    back = R.decode_records(R.encode_messages(df), value="value").collect()
    assert back[0]["voice_mail_plan"] == " yes" and back[0]["total_day_minutes"] == float.fromhex("0x1.09199ap+8")
    assert back[1]["state"] is None and math.isnan(back[1]["total_day_minutes"])


def test_flags_labels_and_indicators(spark):
    df = spark.createDataFrame([("yes",), ("Yes",), (" yes",), ("no",), (None,)], "p string")
    assert [r[0] for r in df.select(X.yes_flag("p")).collect()] == [1, 0, 0, 0, 0]
    assert [r[0] for r in df.select(X.yes_flag("p", ignore_case=True)).collect()] == [1, 1, 1, 0, 0]
    cls = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "c double")
    assert [r[0] for r in cls.select(X.prediction_label("c")).collect()] == ["False", "True", "Unknown", "Unknown"]
    txt = spark.createDataFrame([("True",), ("true",), ("Unknown",), (None,)], "c string")
    assert [r[0] for r in txt.select(X.churn_indicator("c")).collect()] == [1, 0, 0, 0]
    assert [r[0] for r in txt.select(X.class_caption("c")).collect()] == [
        "Prédiction True", "Prédiction true", "Prédiction Unknown", "Prédiction None",
    ]
    probs = spark.createDataFrame([([0.3, 0.7],), ([0.9],), (None,)], "p array<double>")
    assert [r[0] for r in probs.select(X.class_probability("p")).collect()] == [0.7, None, None]


def test_totals_over_empty_collections(spark):
    empty_store = spark.createDataFrame([], S.PREDICTION_SCHEMA)
    empty_res = spark.createDataFrame([], S.RESERVATION_SCHEMA)
    row = RP.prediction_totals({"predictions": empty_store, "reservations": empty_res}).first()
    assert (row["total_count"], row["churn_true_count"], row["churn_false_count"]) == (0, 0, 0)


def test_utc_buckets_do_not_depend_on_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1767312000123456,)], "us long").select(F.timestamp_micros("us").alias("ts"))
        r = df.select(X.utc_date("ts").alias("d"), X.utc_month("ts").alias("m"), F.unix_micros(X.utc_hour("ts")).alias("h")).first()
        assert str(r["d"]) == "2026-01-02" and str(r["m"]) == "2026-01-01" and r["h"] == 1767312000000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bucketed_auc_equals_pairwise_count(spark):
    import numpy as np

    from attrition.operators import evaluation as EV

    rng = np.random.default_rng(7)
    # Made-up scores with many ties, values at the edges, and labels that
    # are not true/false (which must be ignored).
    p1 = np.round(rng.uniform(0, 1, 3000), 2)
    p1[:20] = 0.0
    p1[20:40] = 1.0 - 1e-12
    labels = rng.choice(["true", "false", "maybe"], size=3000, p=[0.3, 0.6, 0.1])
    df = spark.createDataFrame([(float(a), str(b)) for a, b in zip(p1, labels)], "p1 double, label string")
    got = EV.auc_and_log_loss(df, buckets=16).first()
    pos = p1[labels == "true"]
    neg = p1[labels == "false"]
    wins = sum(float((neg < p).sum()) + 0.5 * float((neg == p).sum()) for p in pos)
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert abs(got["auc"] - wins / (len(pos) * len(neg))) < 1e-12


def test_label_index_is_fixed_even_when_churners_dominate(spark):
    from attrition.operators.training import index_label

    # Made-up labels: mostly churners, plus one row that is neither class.
    df = spark.createDataFrame([("true",)] * 5 + [("false",), ("maybe",)], "churn string")
    got = sorted((r["churn"], r["label"]) for r in index_label(df).collect())
    assert got == [("false", 0.0)] + [("true", 1.0)] * 5


def test_struct_flatten_gives_a_null_row_for_a_null_struct(spark):
    df = spark.createDataFrame([(1, (2, "a")), (2, None)], "k int, s struct<x: int, y: string>")
    got = sorted(tuple(r) for r in R.struct_flatten(df, "s").collect())
    assert got == [(1, 2, "a"), (2, None, None)]


def test_feature_vector_matches_long_slots(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    from attrition.operators import extract as XT
    from attrition.operators.training import assemble_features
    from attrition.sources import tables
    from tests import support

    clean = XT.clean_extract(tables.extract(spark, sf001))
    vectors = assemble_features(clean).select(
        "subscriber_id", "extract_date", F.posexplode(vector_to_array("features")).alias("slot", "value")
    )
    long = XT.feature_slots(clean)
    assert support.sorted_rows(vectors) == support.sorted_rows(long)
