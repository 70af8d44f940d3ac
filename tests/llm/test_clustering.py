import hashlib
import math

import numpy as np

from issuelake.llm.clustering import cluster_vectors, nearest, _rotated

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, seed):
    ids, x = [r[0] for r in rows], np.array([[math.floor(1024 * v) for v in r[1]] for r in rows], object)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    c = [list(x[i]) for i in order[:clusters]]
    for step in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, w)) for w in c] for v in x]
        own = [d.index(min(d)) for d in apart]
        if step < rounds:
            c = [[sum(col) // own.count(k) for col in zip(*[v for v, o in zip(x, own) if o == k])] if k in own else c[k] for k in range(len(c))]
    return {i: (o, min(d)) for i, o, d in zip(ids, own, apart)}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6, 8))
    rows = [(i, (points[i % 6] + rng.normal(scale=0.4, size=8)).astype(np.float32).tolist(), "x") for i in range(240)]
    rows += [(1000 + i, rows[0][1], None) for i in range(40)]
    # Rows that no cluster takes: no vector, a wrong length, a null, numbers without end or too large.
    odd = [(2000, None, ""), (2001, [1.0], ""), (2002, [None] + [0.0] * 7, ""), (2003, [float("nan")] * 8, ""), (2004, [float("inf")] * 8, ""), (2005, [1e9] * 8, "")]
    got = cluster_vectors_small(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    expected = plain_clusters(rows, 4, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected and len(got) == len(rows)
    assert {r.inertia for r in got} == {sum(d for _, d in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def cluster_vectors_small(table):
    return cluster_vectors(table, clusters=4, rounds=5, dimensions=8, leading=3)


def test_bounds_rule_out_centroids_and_ties_go_to_the_first():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-900, 900, (8, 64))
    centroids[5] = centroids[2]
    vectors = centroids[rng.integers(0, 8, 500)] + rng.integers(-60, 60, (500, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0][:, :16]
    cluster, distance, compared = nearest(vectors, *_rotated(vectors, rotation), centroids, rotation)
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert compared < 2 * len(vectors) < full.size


def test_few_vectors(spark):
    assert cluster_vectors_small(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = cluster_vectors_small(spark.createDataFrame([(7, [0.5] * 8, "")], SCHEMA)).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in alone] == [(7, 0, 0, 0)]
    same = cluster_vectors_small(spark.createDataFrame([(i, [0.5] * 8, "") for i in range(3)], SCHEMA)).collect()
    assert {(r.cluster, r.distance) for r in same} == {(0, 0)}
