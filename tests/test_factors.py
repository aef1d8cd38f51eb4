"""Factor recommendations against dense solves that score every film for every user."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from reelforge.session import materialize


def dense_model(ratings, reg=10.0, rank=8, rounds=10):
    users, films = sorted({u for u, _, _ in ratings}), sorted({f for _, f, _ in ratings})
    at = np.array([(users.index(u), films.index(f)) for u, f, _ in ratings])
    r = np.array([x for _, _, x in ratings])
    mean = r.mean()
    rows = np.zeros((len(r), len(users) + len(films)))
    rows[np.arange(len(r)), at[:, 0]] = rows[np.arange(len(r)), len(users) + at[:, 1]] = 1
    b = np.linalg.solve(rows.T @ rows + reg * np.eye(rows.shape[1]), rows.T @ (r - mean))
    y, seen = np.zeros((len(users), len(films))), np.zeros((len(users), len(films)))
    y[at[:, 0], at[:, 1]], seen[at[:, 0], at[:, 1]] = r - mean - rows @ b, 1
    q = np.array([[1.0 if f >> k & 1 else -1.0 for k in range(rank)] for f in films])
    solve = lambda v, y, seen: np.array([np.linalg.solve((v * s[:, None]).T @ v + reg * np.eye(rank), v.T @ (x * s)) for x, s in zip(y, seen, strict=True)])
    for _ in range(rounds):
        p = solve(q, y, seen)
        q = solve(p, y.T, seen.T)
    return users, films, mean + b[:len(users), None] + b[len(users):] + p @ q.T, mean, b[len(users):]


def test_stored_results_leave_no_shuffle_files(spark):
    shuffled = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before = shuffled()
    stored = materialize(spark.range(1000).repartition(3, "id"), "numbers")
    assert not shuffled() - before
    assert stored.count() == 1000
