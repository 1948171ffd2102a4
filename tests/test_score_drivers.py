"""The fit of review scores against numpy's least squares over single observations."""

from __future__ import annotations

import numpy as np
import pytest

from marketpulse.plans.fact import order_fact
from marketpulse.plans.score_drivers import score_drivers, solved
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources.ingest import load_marketplace

NUMBERS = ("intercept", "delay_days", "late", "long_delay", "revenue_brl", "item_count", "max_installments")
KINDS = ("primary_payment_type", "carrier", "uf")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coefficients_and_errors_equal_least_squares(spark, data_dir, folder):
    m = load_marketplace(spark, f"{data_dir}/{folder}")
    fact = order_fact(m, review_sentiment_fact(m.raw_reviews).limit(0)).filter("order_status = 'delivered'")
    rows = fact.join(m.review_scores.select("order_id", "score"), "order_id").toPandas()
    rows = rows.assign(intercept=1, late=rows.on_time.eq(False) * 1, long_delay=(rows.delay_days >= 20) * 1)
    rows = rows.dropna(subset=["score", *NUMBERS, *KINDS])
    found = {(r.variable, r.value): r for r in score_drivers(m).collect()}
    inputs = {(name, None): rows[name].astype(float) for name in NUMBERS}
    for kind in KINDS:
        counts = rows[kind].value_counts()
        usual = min(counts[counts == counts.max()].index)
        inputs |= {(kind, value): (rows[kind] == value) * 1.0 for value in counts.index if value != usual}
    assert found.keys() == inputs.keys() and {r.observations for r in found.values()} == {len(rows)}

    x, y = np.column_stack(list(inputs.values())), rows.score.to_numpy(float)
    size = np.maximum(np.linalg.norm(x, axis=0), 1)
    inverse = np.linalg.pinv(x / size, rcond=1e-10)
    coefficients, rank = inverse @ y, np.linalg.matrix_rank(x / size, tol=1e-8)
    variance = ((y - x / size @ coefficients) ** 2).sum() / (len(y) - rank)
    unique = np.abs(inverse @ (x / size) - np.eye(len(size))).max(axis=1) < 1e-6
    errors = np.sqrt(variance * (inverse ** 2).sum(axis=1))
    for key, coefficient, error, known in zip(inputs, coefficients / size, errors / size, unique):
        if known:
            assert found[key].coefficient == pytest.approx(coefficient, rel=1e-6, abs=1e-9)
            assert found[key].std_error == pytest.approx(error, rel=1e-6)
        else:
            assert found[key].coefficient is None and found[key].std_error is None


def test_inputs_that_depend_on_each_other_are_left_undetermined():
    x = np.array([[1, 2, 2, 0], [1, 3, 3, 0], [1, 5, 5, 0], [1, 4, 4, 1]], object)
    y = np.array([5, 7, 11, 10], object)  # 1 + 2 * the second, and 1 more where the last is 1
    both = np.column_stack([x, y])
    table, divisor, free = solved(both.T @ both)
    assert free == [0, 1, 3] and table[4, 4] == 0
    assert table[0, 2] == table[3, 2] == 0 and table[1, 2] != 0
    assert [table[k, 4] / divisor for k in (0, 3)] == [1, 1]


def test_no_orders(spark, data_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.001")
    m.raw = {name: m.raw[name].limit(0) for name in m.raw}
    rows = score_drivers(m).collect()
    assert [(r.variable, r.coefficient, r.observations) for r in rows] == [(name, None, 0) for name in NUMBERS]
