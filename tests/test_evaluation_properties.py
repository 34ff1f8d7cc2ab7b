"""Evaluation operators against a plain-Python computation on random prediction tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulseframe.operators import evaluation

SCHEMA = "run_id string, ts_number string, category string, prediction string, probability double"

# Small value sets so that duplicates, nulls and classes seen on one side only are common.
ROW = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["1", "2", "3"]),
                st.sampled_from(["a", "b", "c", None]), st.sampled_from(["a", "b", "d", None]),
                st.sampled_from([0.5, 0.9, None]))


def brute_force(rows):
    usable = sorted({r for r in rows if r[2] is not None and r[3] is not None}, key=repr)
    runs = {}
    for run, _ts, cat, pred, _p in usable:
        runs.setdefault(run, []).append((cat, pred))
    cm, per_class, summary = {}, {}, {}
    for run, pairs in runs.items():
        classes = sorted({c for c, _ in pairs} | {p for _, p in pairs})
        for t in classes:
            for p in classes:
                cm[(run, t, p)] = sum(1 for c, q in pairs if (c, q) == (t, p))
        total = len(pairs)
        wf1 = 0.0
        for k in classes:
            support = sum(1 for c, _ in pairs if c == k)
            predicted = sum(1 for _, q in pairs if q == k)
            correct = sum(1 for c, q in pairs if c == k and q == k)
            prec = correct / predicted if predicted else 0.0
            rec = correct / support if support else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            per_class[(run, k)] = (support, predicted, correct, prec, rec, f1)
            wf1 += support * f1
        first = sorted({c for c, _ in pairs}, key=lambda k: (-per_class[(run, k)][0], k))[0]
        summary[run] = (total, first, sum(1 for c, q in pairs if c == q) / total,
                        per_class[(run, first)][3], per_class[(run, first)][4], wf1 / total)
    return cm, per_class, summary


def _close(a, b):
    return all(abs(x - y) < 1e-12 if isinstance(x, float) else x == y for x, y in zip(a, b))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_evaluation_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    cm, per_class, summary = brute_force(rows)
    got_cm = {(r["run_id"], r["category"], r["prediction"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    assert got_cm == cm
    got_pc = {(r["run_id"], r["category"]): (r["support"], r["predicted"], r["correct"], r["precision"], r["recall"],
                                             r["f1"]) for r in evaluation.precision_recall_by_class(df).collect()}
    assert set(got_pc) == set(per_class)
    assert all(_close(got_pc[k], per_class[k]) for k in per_class)
    got_sum = {r["run_id"]: (r["evaluated"], r["first_class"], r["accuracy"], r["precision_first"],
                             r["recall_first"], r["weighted_f1"]) for r in evaluation.evaluate_predictions(df).collect()}
    assert set(got_sum) == set(summary)
    assert all(_close(got_sum[k], summary[k]) for k in summary)
