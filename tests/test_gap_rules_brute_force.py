"""The binned outlier limits against a row-by-row statement of both gap rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lossaudit.plans import dataset


def top_rule(values, gap=Decimal(2)):
    v = sorted((x for x in values if x > 0), reverse=True)
    k = 0
    while k < len(v) - 1 and v[k] >= gap * v[k + 1]:
        k += 1
    return len(v), k, (v[k] if k > 0 else None)


def body_rule(values, gap=Decimal(2)):
    v = sorted((x for x in values if x > 0), reverse=True)
    if not v:
        return 0, 0, None
    groups, cur = [], [v[0]]
    for a, b in zip(v, v[1:]):
        if a >= gap * b:
            groups.append(cur)
            cur = []
        cur.append(b)
    groups.append(cur)
    best = max(range(len(groups)), key=lambda i: (len(groups[i]), i))
    above = sum(len(g) for g in groups[:best])
    return len(v), above, (groups[best][0] if above > 0 else None)


def lists():
    rng = random.Random(7)
    fixed = [[1000, 400, 100, 90], [1000, 900, 100, 90], [200, 100, 50, 25], [5, 5, 5], [7], [],
             [0.01, 0.02, 1000000], [300, 150, 149.99, 10, 10, 10, 1]]
    out = [[Decimal(str(x)) for x in f] for f in fixed]
    for _ in range(10):
        n = rng.randint(1, 40)
        out.append([Decimal(str(round(rng.lognormvariate(4, 2), 2))) or Decimal("0.01") for _ in range(n)])
    return out


def test_binned_limits_equal_brute_force(spark):
    ls = lists()
    while len(ls) % 3:
        ls.append([])
    for i in range(0, len(ls), 3):
        g, m, d = ls[i], ls[i + 1], ls[i + 2]
        n = max(len(g), len(m), len(d), 1)
        rows = [(j, dt.date(2025, 1, 1), None, None, 1, g[j] if j < len(g) else None, g[j] if j < len(g) else None,
                 1, 1, m[j] if j < len(m) else None, 1, d[j] if j < len(d) else None) for j in range(n)]
        ds = spark.createDataFrame(rows, dataset.CONTRACT)
        top = {r.measure: (r.n_values, r.n_above, r.limit) for r in dataset.top_gap_limit(ds).collect()}
        body = {r.measure: (r.n_values, r.n_above, r.limit) for r in dataset.body_gap_limit(ds).collect()}
        for name, vals in (("gross", g), ("mail_sum", m), ("dispute_sum", d)):
            assert top[name] == top_rule(vals), (name, vals)
            assert body[name] == body_rule(vals), (name, vals)
