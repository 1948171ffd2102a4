"""How much delay, lateness, payment, price, carrier and state each move the review score.

An ordinary least squares fit over all scored reviews of delivered orders. Spark sums the
products of the inputs for each combination of payment type, carrier and state, so the
fit works on these few sums however many reviews there are. All inputs are whole numbers (prices in
cents), so the sums are exact, and so is the answer to whether the data determine a coefficient.
"""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators.views import item_stats, payment_summary
from marketpulse.sources.ingest import Marketplace

#: Numeric inputs, and how many units of the exact sums make one unit of each.
NUMBERS = {"intercept": 1, "delay_days": 1, "late": 1, "long_delay": 1, "revenue_brl": 100, "item_count": 1, "max_installments": 1}
#: Inputs with an indicator for each value but the most frequent one.
KINDS = ("primary_payment_type", "carrier", "uf")
LONG_DELAY_DAYS = 20
RESULT = "variable string, value string, coefficient double, std_error double, observations long"


def scored_orders(m: Marketplace) -> DataFrame:
    """Delivered orders with all inputs known, and the number, sum and sum of squares of their scores."""
    scores = m.review_scores.filter("score IS NOT NULL").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum"), F.sum(F.col("score") * F.col("score")).alias("squares"))
    rows = (
        m.delivered().join(scores, "order_id")
        .join(item_stats(m.items), "order_id")
        .join(payment_summary(m.payments), "order_id")
        .join(m.customers.select("customer_id", "uf"), "customer_id"))
    inputs = {
        "intercept": F.lit(1), "late": F.when(~F.col("on_time"), 1).otherwise(0),
        "long_delay": (F.col("delay_days") >= LONG_DELAY_DAYS).cast("int"), "revenue_brl": F.col("revenue_brl") * 100,
    }
    return rows.select(
        *KINDS, "n", "sum", "squares", *(inputs.get(name, F.col(name)).cast("decimal(18,0)").alias(name) for name in NUMBERS)
    ).dropna()


def summed_products(orders: DataFrame) -> DataFrame:
    """Per payment type, carrier and state: the sums over all reviews of each product of two inputs or of input and score."""
    def total(*factors: str) -> F.Column:
        product = F.lit(1).cast("decimal(1,0)")
        for name in factors:
            product = product * F.col(name)
        return F.sum(product.cast("decimal(38,0)"))

    return orders.groupBy(*KINDS).agg(
        *(total(a, b, "n").alias(f"{a}*{b}") for a, b in combinations_with_replacement(NUMBERS, 2)),
        *(total(a, "sum").alias(f"{a}*score") for a in NUMBERS), total("squares").alias("score*score"))


def solved(sums: np.ndarray) -> tuple[np.ndarray, int, list[int]]:
    """Solve for all inputs that don't depend on earlier ones, in whole numbers.

    `sums` holds the products of all inputs and, last, the score. Returns a table, its common divisor and
    the inputs solved for. Divided by it, the table has the inverse of their sums of products, in the last column
    the coefficients, in the columns of the other inputs what ties them to those, and in the corner the squared error.
    """
    table, divisor, free = sums.copy(), 1, []
    for k in range(len(table) - 1):
        pivot = table[k, k]
        if not pivot:
            continue
        row, column = table[k].copy(), table[:, k].copy()
        table = (table * pivot - np.outer(column, row)) // divisor
        table[k], table[:, k], table[k, k] = row, -column, divisor
        divisor = pivot
        free.append(k)
    return table, divisor, free


def score_drivers(m: Marketplace) -> DataFrame:
    """One row per input: its coefficient, standard error and the number of observations.

    Both figures are NULL where the data don't determine the coefficient, and the error also where no observation
    is left over to estimate it. Reviews of orders with an unknown input are left out.
    """
    cells = summed_products(scored_orders(m)).collect()  # one row per payment type, carrier and state
    observations = sum(int(cell["intercept*intercept"]) for cell in cells)
    names: list[tuple[str, str | None]] = [(name, None) for name in NUMBERS]
    for kind in KINDS:
        seen = Counter()
        for cell in cells:
            seen[cell[kind]] += int(cell["intercept*intercept"])
        by_frequency = sorted(seen, key=lambda value: (-seen[value], value))
        names += [(kind, value) for value in sorted(by_frequency[1:])]
    places = {name: i for i, name in enumerate(names)}
    score = len(names)
    sums = np.zeros((score + 1, score + 1), object)
    for cell in cells:
        # In a cell an indicator is 1 or 0 throughout, so its products are those of the intercept.
        inputs = [(name, places[name, None]) for name in NUMBERS]
        inputs += [("intercept", places[kind, cell[kind]]) for kind in KINDS if (kind, cell[kind]) in places]
        for a, i in inputs:
            for b, j in inputs:
                key = f"{a}*{b}"
                sums[i, j] += int(cell[key if key in cell else f"{b}*{a}"])
            product = int(cell[f"{a}*score"])
            sums[i, score] += product
            sums[score, i] += product
        sums[score, score] += int(cell["score*score"])

    table, divisor, free = solved(sums)
    tied = [k for k in range(score) if k not in free]
    left = observations - len(free)
    rows = []
    for k, (name, value) in enumerate(names):
        coefficient = error = None
        if k in free and not any(table[k, other] for other in tied):
            unit = NUMBERS.get(name, 1)
            coefficient = float(Fraction(table[k, score] * unit, divisor))
            if left:
                error = unit * sqrt(Fraction(table[score, score] * table[k, k], divisor * divisor * left))
        rows.append((name, value, coefficient, error, observations))
    return m.spark.createDataFrame(rows, RESULT)
