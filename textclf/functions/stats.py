"""Distribution tails used by the statistical tests.

The chi-square and F tails call Apache Commons Math, which ships with every Spark
installation, through ``java_method``; they stay inside the JVM. The studentized range
has no library implementation there, so its tail is a vectorised pandas UDF doing
Gauss-Legendre quadrature; it runs only on small pair tables.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X > chi2) for X chi-square with ``dof`` degrees of freedom; 1 when dof is 0.

    Computed as the regularised upper incomplete gamma Q(dof/2, chi2/2), accurate far
    into the tail (it only underflows below the smallest double).
    """
    a = dof.cast("double") / F.lit(2.0)
    x = chi2.cast("double") / F.lit(2.0)
    tail = F.call_function("java_method", F.lit(_GAMMA), F.lit("regularizedGammaQ"), a, x)
    return (F.when(dof.isNull() | chi2.isNull(), F.lit(None).cast("double"))
            .when(dof <= 0, F.lit(1.0))
            .when(chi2 <= 0, F.lit(1.0))
            .otherwise(tail.cast("double")))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(X > f) for X ~ F(d1, d2): the regularised beta I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    d1d = d1.cast("double")
    d2d = d2.cast("double")
    x = d2d / (d2d + d1d * f)
    tail = F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"),
                           x, d2d / F.lit(2.0), d1d / F.lit(2.0))
    return (F.when(f.isNull() | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double"))
            .otherwise(tail.cast("double")))


# Composite Gauss-Legendre rules for the two integrals of the studentized range.
_Z_PANELS = 12
_Z_NODES, _Z_WEIGHTS = np.polynomial.legendre.leggauss(24)
_S_PANELS = 12
_S_NODES, _S_WEIGHTS = np.polynomial.legendre.leggauss(24)
_erf = np.vectorize(math.erf, otypes=[float])


def _composite(lo: float, hi: float, panels: int, nodes: np.ndarray,
               weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.linspace(lo, hi, panels + 1)
    half = (edges[1:] - edges[:-1]) / 2.0
    mid = (edges[1:] + edges[:-1]) / 2.0
    x = (mid[:, None] + half[:, None] * nodes[None, :]).ravel()
    w = (half[:, None] * weights[None, :]).ravel()
    return x, w


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)))


def _range_cdf_normal(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for each w."""
    z, zw = _composite(-8.5, 8.5, _Z_PANELS, _Z_NODES, _Z_WEIGHTS)
    pdf = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cdf_z = _phi_cdf(z)
    cdf_shift = _phi_cdf(z[None, :] - w[:, None])
    inner = np.clip(cdf_z[None, :] - cdf_shift, 0.0, 1.0) ** (k - 1)
    return np.clip(k * (inner * (pdf * zw)[None, :]).sum(axis=1), 0.0, 1.0)


def studentized_range_sf_scalar(q: float, k: int, df: float) -> float:
    """P(Q > q) for the studentized range with k groups and df degrees of freedom."""
    if q is None or k is None or df is None or not np.isfinite(q) or k < 2 or df <= 0:
        return float("nan")
    if q <= 0:
        return 1.0
    if df > 1e7:
        return float(1.0 - _range_cdf_normal(np.array([q]), int(k))[0])
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sd)
    hi = 1.0 + 14.0 * sd + (8.0 if df < 4 else 0.0)
    s, sw = _composite(lo, hi, _S_PANELS, _S_NODES, _S_WEIGHTS)
    log_density = (df - 1.0) * np.log(s) - df * s * s / 2.0
    density = np.exp(log_density - log_density.max()) * sw
    density /= density.sum()
    cdf = float((density * _range_cdf_normal(q * s, int(k))).sum())
    return float(min(1.0, max(0.0, 1.0 - cdf)))


@pandas_udf(DoubleType())
def studentized_range_sf(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised upper tail of the studentized range (null in, null out)."""
    out = []
    for qi, ki, di in zip(q, k, df):
        if pd.isna(qi) or pd.isna(ki) or pd.isna(di):
            out.append(None)
        else:
            value = studentized_range_sf_scalar(float(qi), int(ki), float(di))
            out.append(None if math.isnan(value) else value)
    return pd.Series(out, dtype="float64")
