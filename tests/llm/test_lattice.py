"""Links between vectors against brute force over all pairs."""

import numpy as np

from lossaudit.llm import lattice_dedup as lattice

from .test_minhash import groups


def made_up_vectors():
    """Per label: unrelated vectors, chains just above and below the limit, one dense family, copies, odd ones."""
    r, out = np.random.default_rng(2), []
    near = lambda v, cosine: (lambda u, z: cosine * u + np.sqrt(1 - cosine**2) * z)(
        v / np.linalg.norm(v), (lambda z: z / np.linalg.norm(z))((lambda z: z - z @ v * v / (v @ v))(r.normal(size=len(v)))))
    for label in (1, 2, 2, 2):
        base = [r.normal(size=32) for _ in range(60)]
        out += [(label, v.tolist()) for v in base]
        for v in base[:30]:
            out += [(label, near(v, c).tolist()) for c in (0.9305, 0.9295, 0.97, 0.995)]
        out += [(label, near(base[0], 0.98).tolist()) for _ in range(80)] + [(label, base[1].tolist()), (label, (3e200 * base[1]).tolist())] * 5
    zero, odd = [0.0] * 32, r.normal(size=32).tolist()
    return out + [(1, zero), (1, None), (1, []), (None, odd), (None, odd), (1, [float("nan"), *odd[1:]]), (1, [None, *odd[1:]]), (1, [float("inf"), *odd[1:]]), (1, [1.0, 2.0]), (1, [2.0, 4.0])]


def test_links_equal_brute_force(spark, monkeypatch):
    rows = made_up_vectors()
    units = [np.array(v) / np.abs(v).max() if l and v and None not in v and np.isfinite(v).all() and any(v) else None for l, v in rows]
    links = [(i, j) for i, x in enumerate(units) for j in range(i) if x is not None and units[j] is not None and rows[i][0] == rows[j][0]
             and len(x) == len(units[j]) and x @ units[j] / np.linalg.norm(x) / np.linalg.norm(units[j]) >= 0.93]
    want, counts = groups(range(len(rows)), links), np.bincount(np.array(links).reshape(-1), minlength=len(rows))
    table = spark.createDataFrame([(i, l, v, "x") for i, (l, v) in enumerate(rows)], "vec_id long, label int, embedding array<double>, id string")
    for part in (4000, 7):
        monkeypatch.setattr(lattice, "PART", part)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_duplicate_vectors(table.repartition(3)).collect()}
        assert got == {i: (counts[i], want[i], want[i] == i) for i in range(len(rows))}
    assert lattice.near_duplicate_vectors(table.limit(0)).count() == 0


def test_nearest_lattice_point():
    r = np.random.default_rng(1)
    x = r.normal(size=(500, 8)) * 3
    found = lattice.nearest_e8(x)
    assert len(lattice.neighbours()) == 240 and ((found.sum(axis=1) % 2) == 0).all()
    own = ((x - found) ** 2).sum(axis=1)
    for v in lattice.neighbours():
        assert (own <= ((x - found - v) ** 2).sum(axis=1) + 1e-9).all()
