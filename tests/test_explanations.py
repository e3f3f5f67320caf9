"""Reasons for flagged transactions follow from the model and nothing else."""

from __future__ import annotations

from itertools import groupby

from txnrisk.jobs import investigation as IV
from txnrisk.plans.reasons import INPUTS, typical_values


def test_reasons_of_flagged_transactions(spark, sf_dir):
    out = sorted(IV.explain_flagged(spark, sf_dir).collect())
    assert out
    for _, rows in groupby(out, key=lambda r: r.txn_id):
        rows = list(rows)
        assert [r.rank for r in rows] == [1, 2, 3]
        assert len({r.input for r in rows}) == 3 and {r.input for r in rows} <= set(INPUTS)
        assert len({r.probability for r in rows}) == 1 and rows[0].probability >= rows[0].review_threshold
        assert [r.effect for r in rows] == sorted((r.effect for r in rows), reverse=True)
        assert all(r.effect == r.probability - r.probability_without for r in rows)


def test_an_input_at_its_typical_value_has_no_effect(spark, sf_dir):
    from txnrisk.jobs.models import training_table
    from txnrisk.operators.sampling import with_class_weight
    from txnrisk.plans import models as MD
    from txnrisk.plans.reasons import strongest_inputs

    rows = training_table(spark, sf_dir)
    typical = typical_values(rows)
    model = MD.fit(with_class_weight(rows, "label", "weight"), "decision_tree", "weight")
    usual = typical.first().asDict()
    found = strongest_inputs(model, MD.fraud_probability(model, rows.limit(500)), typical, top=len(INPUTS)).join(
        rows.select("txn_id", *INPUTS), "txn_id").collect()
    assert len(found) == 500 * len(INPUTS)
    at_typical = [r for r in found if r[r["input"]] == usual[f"typical_{r['input']}"]]
    assert at_typical and all(r.effect == 0 for r in at_typical)
    assert any(r.effect != 0 for r in found)
