"""Clustering, projection and value models on Spark.

* Standardisation: one aggregation of means and population deviations.
* K-means: k-means++ starts settle on a bounded sample, and the best of them
  on all rows; clusters are numbered by one centre coordinate so runs compare
  directly.
* PCA: the 5 x 5 covariance is aggregated on the executors; only that small
  matrix reaches the driver for the eigen-decomposition.
* Least squares: centred cross-products are aggregated on the executors and
  solved with a pseudo-inverse, which gives the minimum-norm solution when
  features are collinear (they are: the scores are functions of the measures).
* Random forest: :mod:`marquee.operators.forest`, whose trees are grown in branches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators import forest
from marquee.operators.forest import Forest
from marquee.operators.stats import QuantileSpec, exact_quantiles, group_values, stat_literal

CLUSTER_FEATURES = ["popularity", "vote_average", "vote_count", "business_value_score", "topic_diversity_score"]
ENGAGE_VIS_FEATURES = ["engagement_score", "visibility_score"]
REGRESSION_FEATURES = ["popularity", "vote_count", "vote_average", "release_year", "runtime_final",
                       "visibility_score", "engagement_score", "audience_reception_score", "topic_diversity_score"]
SEED = 42
RESTARTS = 30
KMEANS_MAX_ITER = 300
FOREST_TREES = 100
# Beyond any depth that a tree reaches.
FOREST_MAX_DEPTH = 1 << 30
# Bins per feature, at most 256; more follow the data more closely at the cost of time.
FOREST_MAX_BINS = 64


# -- scaling ------------------------------------------------------------------------

def scaler_stats(df: DataFrame, features: list[str]) -> dict:
    """Mean and population standard deviation of each feature (NULL read as 0)."""
    aggs = {}
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs[f"{f}_mean"] = F.avg(x)
        aggs[f"{f}_sd"] = F.stddev_pop(x)
    return group_values(df, aggs)[None]


def standardize(df: DataFrame, features: list[str], stats: dict, prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / sd with NULL as 0; a constant feature gives 0."""
    cols = {}
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        mean, sd = stats[f"{f}_mean"], stats[f"{f}_sd"]
        if sd is None or sd == 0 or mean is None:
            cols[f"{prefix}{f}"] = F.lit(0.0)
        else:
            cols[f"{prefix}{f}"] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols)


# -- k-means ------------------------------------------------------------------------

def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre of each point (the first of equals) and the squared distance."""
    d = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    near = d.argmin(axis=1)
    return near, d[np.arange(len(points)), near]


def _spread_start(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each next centre is a point drawn in proportion to its squared distance to those chosen."""
    centres = points[[rng.integers(len(points))]]
    while len(centres) < k:
        gap = _nearest(points, centres)[1]
        pick = rng.choice(len(points), p=gap / gap.sum()) if gap.sum() > 0 else 0
        centres = np.vstack([centres, points[pick]])
    return centres


def _moved(centres: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Centres at their members' means; one without members stays."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)


def _settle(points: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    for _ in range(KMEANS_MAX_ITER):
        near, gap = _nearest(points, centres)
        sums = np.stack([np.bincount(near, points[:, j], len(centres)) for j in range(points.shape[1])], axis=1)
        new = _moved(centres, sums, np.bincount(near, minlength=len(centres)))
        if np.array_equal(new, centres):
            break
        centres = new
    return float(gap.sum()), centres


def fit_kmeans_many(df: DataFrame, cols: list[str], ks, restarts: int = RESTARTS, seed: int = SEED,
                    sample_rows: int = 10_000, finalists: int = 2) -> dict[int, tuple[np.ndarray, float]]:
    """For each k: centres at a k-means fixed point over all rows of ``df``, and their inertia.

    ``restarts`` k-means++ starts per k settle on a bounded sample (all rows of a
    small table).  The best ``finalists`` of every k then go on over the whole
    table, all of them in one aggregation per iteration.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    share = min(1.0, 1.1 * sample_rows / max(1, data.count()))
    # Drawn and ordered by a hash of whole rows with their ids, so that a cut at the limit favours no values.
    drawn = df.select(*data.columns, F.xxhash64(*df.columns).alias("_draw")).where(
        F.pmod("_draw", F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("_draw").limit(sample_rows)
    points = np.array(drawn.select(*[F.col(c).cast("double") for c in cols]).collect(), float).reshape(-1, len(cols))
    if not len(points):
        return {k: (np.zeros((0, len(cols))), 0.0) for k in ks}
    rng, models = np.random.default_rng(seed), []
    for k in ks:
        found = [_settle(points, _spread_start(points, k, rng)) for _ in range(restarts)]
        models += [(k, c) for _, c in sorted(found, key=lambda f: f[0])[:finalists]]
    centres = [c for _, c in models]

    def partial(batches):
        sums = [np.zeros((len(c), len(cols) + 2)) for c in centres]  # sums, members, squared distances
        for pdf in batches:
            x = pdf.to_numpy(float)
            for s, c in zip(sums, centres, strict=True):
                near, gap = _nearest(x, c)
                for j, w in enumerate([*x.T, np.ones(len(x)), gap]):
                    s[:, j] += np.bincount(near, w, len(c))
        yield pd.DataFrame([(m, k, row.tolist()) for m, s in enumerate(sums) for k, row in enumerate(s)],
                           columns=["model", "centre", "sums"])

    for _ in range(KMEANS_MAX_ITER):
        parts = data.mapInPandas(partial, "model int, centre int, sums array<double>")
        total = [np.zeros((len(c), len(cols) + 2)) for c in centres]
        added = parts.groupBy("model", "centre").agg(*[F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(len(cols) + 2)])
        for r in added.collect():  # one row per centre
            total[r.model][r.centre] = r[2:]
        moved = [_moved(c, t[:, :-2], t[:, -2]) for c, t in zip(centres, total, strict=True)]
        if all(np.allclose(a, b, rtol=0, atol=1e-12) for a, b in zip(moved, centres, strict=True)):
            break
        centres = moved
    best: dict[int, tuple[np.ndarray, float]] = {}
    for (k, _), c, t in zip(models, centres, total, strict=True):
        if k not in best or t[:, -1].sum() < best[k][1]:
            best[k] = c, float(t[:, -1].sum())
    return best


def fit_kmeans(df: DataFrame, cols: list[str], k: int, axis: int = 0) -> np.ndarray:
    """The best k-means centres found, numbered by ascending coordinate ``axis``."""
    centres = fit_kmeans_many(df, cols, [k])[k][0]
    return centres[np.argsort(centres[:, axis], kind="stable")]


def assign_clusters(df: DataFrame, centres: np.ndarray, cols: list[str], out: str) -> DataFrame:
    """Add the number of each row's nearest centre, the smaller number of equals."""
    gaps = [sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre, strict=True)) for centre in centres]
    if not gaps:
        return df.withColumn(out, F.lit(None).cast("int"))
    nearest = F.array_min(F.array(*[F.struct(g.alias("gap"), F.lit(k).alias("k")) for k, g in enumerate(gaps)]))
    return df.withColumn(out, nearest["k"])


def inertia(assigned: DataFrame, cols: list[str], cluster: str) -> float:
    """Sum of squared distances to the members' mean, per cluster (exact for the assignment)."""
    means = assigned.groupBy(cluster).agg(*[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)])
    j = assigned.join(F.broadcast(means), cluster)
    d2 = sum(((F.col(c) - F.col(f"_m_{i}")) ** 2 for i, c in enumerate(cols)), F.lit(0.0))
    return float(j.agg(F.sum(d2)).first()[0] or 0.0)


def centroids(assigned: DataFrame, cols: list[str], cluster: str) -> DataFrame:
    return assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("titles"), *[F.avg(c).alias(c) for c in cols])


# -- PCA --------------------------------------------------------------------------

def principal_axes(df: DataFrame, cols: list[str], n: int = 2):
    """Column means and the top ``n`` unit eigenvectors of the covariance matrix."""
    aggs = {f"m{i}": F.avg(c) for i, c in enumerate(cols)}
    means = group_values(df, aggs)[None]
    m = np.array([means[f"m{i}"] or 0.0 for i in range(len(cols))])
    prods = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                prods[f"c{i}_{j}"] = F.avg((F.col(a) - F.lit(float(m[i]))) * (F.col(b) - F.lit(float(m[j]))))
    cv = group_values(df, prods)[None]
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = cv[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n]
    return m, vecs[:, order], vals[order]


def project(df: DataFrame, cols: list[str], mean, axes, names=("pc1", "pc2")) -> DataFrame:
    outs = {}
    for k, name in enumerate(names):
        e = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(axes[i, k]))
            e = term if e is None else e + term
        outs[name] = e
    return df.withColumns(outs)


# -- regression --------------------------------------------------------------------

def regression_features(df: DataFrame, features=REGRESSION_FEATURES) -> DataFrame:
    """Nine numeric features (NULL as 0) and the median-filled business value as ``label``."""
    q = exact_quantiles(df, [QuantileSpec("med", "business_value_score", 0.5)])
    out = df.select("title_id", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features],
                    F.coalesce(F.col("business_value_score"), stat_literal(None, q, "med")).alias("label"))
    return out


def split_flags(df: DataFrame, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """``is_test``: the ``round(test * n)`` rows with the smallest seeded hash of title_id.

    The order of the hashes depends only on the seed and title_id, so partitioning
    and row order never matter.  The cut moves with the number of titles, which
    keeps the share exact on small tables but lets titles near it change sides
    when the catalog grows.  It is the exact
    interpolated quantile half-way between the k-th and (k+1)-th smallest hash,
    so exactly k rows fall below it (hashes are kept below 2^52, exact in a double).
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("title_id")), F.lit(1 << 52)).cast("double")
    keyed = df.withColumn("_h", h)
    n = keyed.count()
    k = int(round(test * n))
    if n >= 2:
        k = max(1, min(n - 1, k))
    if k <= 0 or n < 2:
        return keyed.withColumn("is_test", F.lit(k > 0 and n > 0)).drop("_h")
    q = exact_quantiles(keyed, [QuantileSpec("cut", "_h", (k - 0.5) / (n - 1))])
    return keyed.withColumn("is_test", F.col("_h") <= F.lit(q[None]["cut"])).drop("_h")


def fit_least_squares(train: DataFrame, features: list[str], label: str = "label"):
    """Minimum-norm least squares with an intercept, from aggregated centred cross-products."""
    cols = [*features, label]
    means = group_values(train, {f"m{i}": F.avg(c) for i, c in enumerate(cols)})[None]
    mu = np.array([means[f"m{i}"] or 0.0 for i in range(len(cols))])
    prods = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                prods[f"p{i}_{j}"] = F.sum((F.col(a) - F.lit(float(mu[i]))) * (F.col(b) - F.lit(float(mu[j]))))
    s = group_values(train, prods)[None]
    d = len(features)
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = s[f"p{i}_{j}"] or 0.0
        xty[i] = s[f"p{i}_{d}"] or 0.0
    # lstsq on the normal equations returns their minimum-norm solution, which is
    # the minimum-norm least-squares fit when the features are collinear.
    beta = np.linalg.lstsq(xtx, xty, rcond=1e-12)[0]
    intercept = float(mu[d] - mu[:d] @ beta)
    return intercept, beta


def linear_prediction(features: list[str], intercept: float, beta) -> Column:
    e = F.lit(intercept)
    for f, b in zip(features, beta):
        e = e + F.lit(float(b)) * F.col(f)
    return e


def fit_forest(train: DataFrame, features: list[str], path: str, label: str = "label", trees: int = FOREST_TREES,
               depth: int = FOREST_MAX_DEPTH, seed: int = SEED) -> Forest:
    """Fit a random forest, save it in folder ``path`` and return it as read back."""
    return forest.fit(train, features, label, path, trees, depth, FOREST_MAX_BINS, seed)


def forest_prediction(df: DataFrame, model: Forest, features: list[str], out: str) -> DataFrame:
    return forest.predict(df, model, features, out)


def regression_metrics(pred: DataFrame, actual: str, models: dict[str, str]) -> DataFrame:
    """Test MSE, RMSE and R² per model; R² is NULL when the actuals are constant."""
    rows = []
    for name, col in models.items():
        err = F.col(actual) - F.col(col)
        r = pred.agg(F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                     F.var_pop(actual).alias("var"), F.count(F.lit(1)).alias("n"))
        r = r.select(F.lit(name).alias("model"), "mse", F.sqrt("mse").alias("rmse"),
                     F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))
        rows.append(r)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def importance_table(model: Forest, features: list[str]):
    pairs = sorted(zip(features, model.importances()), key=lambda t: (-t[1], t[0]))
    return [(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)]
