"""Regression with AR(p) errors after d differences, fitted by exact likelihood.

Model: ``y[t] = c + beta * x[t] + u[t]`` where ``u`` differenced ``d`` times is
a stationary AR(p) process with Gaussian innovations of variance ``sigma2``.
The constant exists only when ``d = 0``.  After differencing, the regression
``w = X b + e`` has AR(p) errors; for a given ``phi`` the exact likelihood is
the prediction-error decomposition

    -2 log L = n log(2 pi sigma2) + log|V| + (e1' V^-1 e1 + sum a_t^2) / sigma2

with ``V`` the p x p autocovariance matrix of the first p errors (unit
innovation variance) and ``a_t = e_t - sum phi_i e_{t-i}`` for ``t > p``.
``b`` and ``sigma2`` are concentrated out by generalised least squares, so
only ``phi`` is searched, through partial autocorrelations in (-1, 1) that
keep it stationary (Jones, 1980).  NumPy only; one call fits one series.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

LOG_2PI = math.log(2.0 * math.pi)


def pacf_to_ar(r: np.ndarray) -> np.ndarray:
    """Durbin-Levinson map from partial autocorrelations to AR coefficients."""
    phi = np.zeros(0)
    for rk in r:
        phi = np.concatenate([phi - rk * phi[::-1], [rk]])
    return phi


def ar_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Inverse of :func:`pacf_to_ar` for a stationary ``phi``."""
    phi = np.asarray(phi, dtype=float).copy()
    p = len(phi)
    r = np.zeros(p)
    for k in range(p, 0, -1):
        rk = phi[k - 1]
        r[k - 1] = rk
        if k > 1:
            denom = 1.0 - rk * rk
            phi = (phi[: k - 1] + rk * phi[: k - 1][::-1]) / denom
    return r


def _to_unit(theta: np.ndarray) -> np.ndarray:
    return theta / np.sqrt(1.0 + theta * theta)


def _from_unit(r: np.ndarray) -> np.ndarray:
    r = np.clip(r, -0.999999, 0.999999)
    return r / np.sqrt(1.0 - r * r)


def ar_autocovariance(phi: np.ndarray, lags: int) -> np.ndarray:
    """Autocovariances gamma_0..gamma_{lags-1} of AR(phi) with unit innovations."""
    p = len(phi)
    m = max(p, lags - 1)
    a = np.eye(m + 1)
    for k in range(m + 1):
        for i in range(1, p + 1):
            a[k, abs(k - i)] -= phi[i - 1]
    rhs = np.zeros(m + 1)
    rhs[0] = 1.0
    gamma = np.linalg.solve(a, rhs)
    return gamma[:lags]


def _whiten(phi: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, float]:
    """Apply the exact AR whitening to the columns of ``z``; also log|V|."""
    p = len(phi)
    n = z.shape[0]
    if p == 0:
        return z.copy(), 0.0
    gamma = ar_autocovariance(phi, p)
    v = np.array([[gamma[abs(i - j)] for j in range(p)] for i in range(p)])
    chol = np.linalg.cholesky(v)
    head = np.linalg.solve(chol, z[:p])
    tail = z[p:].copy()
    for i in range(1, p + 1):
        tail -= phi[i - 1] * z[p - i : n - i]
    logdet = 2.0 * float(np.sum(np.log(np.diag(chol))))
    return np.vstack([head, tail]), logdet


def concentrated_fit(phi: np.ndarray, w: np.ndarray, x: np.ndarray):
    """GLS coefficients, sigma2 and exact log-likelihood for a given ``phi``."""
    n = len(w)
    z = np.column_stack([w, x])
    white, logdet = _whiten(phi, z)
    wy, wx = white[:, 0], white[:, 1:]
    b, *_ = np.linalg.lstsq(wx, wy, rcond=None)
    resid = wy - wx @ b
    sse = float(resid @ resid)
    sigma2 = sse / n
    if sigma2 <= 0:
        return b, sigma2, -math.inf
    loglik = -0.5 * (n * (LOG_2PI + math.log(sigma2) + 1.0) + logdet)
    return b, sigma2, loglik


def full_loglik(b: np.ndarray, phi: np.ndarray, sigma2: float, w: np.ndarray, x: np.ndarray) -> float:
    """Exact log-likelihood at explicit parameters (used for standard errors)."""
    if sigma2 <= 0:
        return -math.inf
    n = len(w)
    e = (w - x @ b)[:, None]
    white, logdet = _whiten(phi, e)
    q = float(white[:, 0] @ white[:, 0])
    return -0.5 * (n * (LOG_2PI + math.log(sigma2)) + logdet + q / sigma2)


def nelder_mead(
    f, x0: np.ndarray, step: float = 0.5, tol: float = 1e-12, spread: float = 1e-9, max_iter: int = 4000
):
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method.

    The search ends when values differ by ``tol`` and points by ``spread`` at most.
    """
    n = len(x0)
    pts = [x0.astype(float)]
    for i in range(n):
        e = np.zeros(n)
        e[i] = step
        pts.append(x0 + e)
    vals = [f(p) for p in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol) and np.max(
            np.abs(np.array(pts[1:]) - pts[0])
        ) < spread:
            break
        centroid = np.mean(pts[:-1], axis=0)
        worst = pts[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (worst - centroid)
            fc = f(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                best = pts[0]
                pts = [best] + [best + 0.5 * (p - best) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


@dataclass
class ArimaxFit:
    """Result of one series fit; estimates are None unless ``status == 'ok'``."""

    p: int
    d: int
    n_obs: int
    status: str
    intercept: float | None = None
    beta: float | None = None
    phi: list[float] | None = None
    stderr: list[float] | None = None
    sigma2: float | None = None
    loglik: float | None = None
    tail_u: list[float] | None = None
    extra: dict = field(default_factory=dict)


def _conditional_start(w: np.ndarray, x: np.ndarray, p: int) -> np.ndarray:
    """Conditional least-squares AR start from OLS residuals, made stationary."""
    b, *_ = np.linalg.lstsq(x, w, rcond=None)
    e = w - x @ b
    if p == 0 or len(e) <= 2 * p:
        return np.zeros(p)
    lagged = np.column_stack([e[p - i : len(e) - i] for i in range(1, p + 1)])
    phi, *_ = np.linalg.lstsq(lagged, e[p:], rcond=None)
    for _ in range(50):
        if np.all(np.abs(np.roots(np.concatenate([[1.0], -phi]))) < 0.999):
            return phi
        phi = phi * 0.9
    return np.zeros(p)


def _hessian(f, x: np.ndarray) -> np.ndarray:
    k = len(x)
    h = np.zeros((k, k))
    steps = 1e-4 * np.maximum(np.abs(x), 1e-2)
    for i in range(k):
        for j in range(i, k):
            ei = np.zeros(k)
            ej = np.zeros(k)
            ei[i] = steps[i]
            ej[j] = steps[j]
            val = (
                f(x + ei + ej) - f(x + ei - ej) - f(x - ei + ej) + f(x - ei - ej)
            ) / (4.0 * steps[i] * steps[j])
            h[i, j] = h[j, i] = val
    return h


def fit_arimax(
    y: np.ndarray, x: np.ndarray, p: int, d: int, near: list[float] | None = None, errors: bool = True
) -> ArimaxFit:
    """Fit ``y = c + beta x + u``, ``u`` ARIMA(p, d, 0), by exact maximum likelihood.

    ``near`` holds the AR coefficients of a fit to nearly the same weeks. They then replace one of the search's
    starting points, and one search from each has to do, to about five digits. Without ``errors`` no standard
    errors are computed.
    """
    y = np.asarray(y, dtype=float)
    x = np.asarray(x, dtype=float)
    n_obs = len(y)
    if d not in (0, 1) or p < 0:
        return ArimaxFit(p, d, n_obs, "unsupported_order")
    if not (np.all(np.isfinite(y)) and np.all(np.isfinite(x))):
        return ArimaxFit(p, d, n_obs, "missing_values")
    w, xd = y.copy(), x.copy()
    for _ in range(d):
        w, xd = np.diff(w), np.diff(xd)
    design = xd[:, None] if d > 0 else np.column_stack([np.ones_like(xd), xd])
    k = design.shape[1]
    n = len(w)
    if n < p + k + 2:
        return ArimaxFit(p, d, n_obs, "too_short")
    if np.linalg.matrix_rank(design) < k:
        return ArimaxFit(p, d, n_obs, "singular")
    ols_b, *_ = np.linalg.lstsq(design, w, rcond=None)
    if np.allclose(w - design @ ols_b, 0.0):
        return ArimaxFit(p, d, n_obs, "zero_variance")

    def objective(theta: np.ndarray) -> float:
        phi = pacf_to_ar(_to_unit(theta))
        try:
            _, _, ll = concentrated_fit(phi, w, design)
        except np.linalg.LinAlgError:
            return math.inf
        return -ll if math.isfinite(ll) else math.inf

    starts = [np.zeros(p) if near is None else _from_unit(ar_to_pacf(np.array(near)))]
    if p:
        starts.insert(0, _from_unit(ar_to_pacf(_conditional_start(w, design, p))))
    best_theta, best_val = None, math.inf
    if p == 0:
        starts, best_theta, best_val = [], np.zeros(0), objective(np.zeros(0))
    for theta0 in starts:
        theta, val = theta0, objective(theta0)
        if near is not None:
            theta, val = nelder_mead(objective, theta0, step=0.1, tol=1e-8, spread=1e-4)
        for _ in range(8 if near is None else 0):
            new_theta, new_val = nelder_mead(objective, theta, step=0.3 if _ == 0 else 0.05)
            improved = val - new_val
            theta, val = (new_theta, new_val) if new_val <= val else (theta, val)
            if improved < 1e-10:
                break
        if val < best_val:
            best_theta, best_val = theta, val
    if best_theta is None or not math.isfinite(best_val):
        return ArimaxFit(p, d, n_obs, "failed")
    phi = pacf_to_ar(_to_unit(best_theta)) if p else np.zeros(0)
    b, sigma2, loglik = concentrated_fit(phi, w, design)
    if not (math.isfinite(loglik) and sigma2 > 0):
        return ArimaxFit(p, d, n_obs, "failed")

    params = np.concatenate([b, phi, [sigma2]])

    def neg_ll(par: np.ndarray) -> float:
        return -full_loglik(par[:k], par[k : k + p], par[-1], w, design)

    stderr: list[float | None] = [None] * len(params)
    if errors:
        try:
            cov = np.linalg.inv(_hessian(neg_ll, params))
            stderr = [float(math.sqrt(v)) if v > 0 else None for v in np.diag(cov)]
        except (np.linalg.LinAlgError, ValueError):
            pass

    intercept = float(b[0]) if d == 0 else None
    beta = float(b[-1])
    u = y - (intercept or 0.0) - beta * x
    return ArimaxFit(
        p=p,
        d=d,
        n_obs=n_obs,
        status="ok",
        intercept=intercept,
        beta=beta,
        phi=[float(v) for v in phi],
        stderr=stderr,
        sigma2=float(sigma2),
        loglik=float(loglik),
        tail_u=[float(v) for v in u[len(u) - (p + d) :]] if p + d else [],
    )


def forecast_residuals(phi: list[float], d: int, tail_u: list[float], steps: int) -> np.ndarray:
    """Multi-step forecast of ``u`` from its last ``p + d`` values (reference helper)."""
    p = len(phi)
    u_hist = np.asarray(tail_u, dtype=float)
    w_hist = list(np.diff(u_hist, n=d) if d else u_hist)
    out_w = []
    for _ in range(steps):
        nxt = sum(phi[i] * w_hist[-1 - i] for i in range(p)) if p else 0.0
        w_hist.append(nxt)
        out_w.append(nxt)
    out = np.asarray(out_w)
    for _ in range(d):
        out = u_hist[-1] + np.cumsum(out)
    return out


def fit_series_frame(pdf, keys: list[str], orders: dict[str, tuple[int, int]], launch):
    """Fit the weeks before ``launch`` of one series: a pandas frame of (keys, week, managed, organic).

    Runs inside ``applyInPandas``: one call per series, whose size is bounded
    by the number of training weeks.  Returns a one-row pandas frame.
    """
    import pandas as pd

    first = pdf.iloc[0]
    pdf = pdf[pdf["week"] < launch].sort_values("week")
    order = orders.get(first["activation_type"])
    row = {k: first[k] for k in keys}
    row.update(n_obs=len(pdf), train_end=pdf["week"].max() if len(pdf) else None)
    if order is None:
        fit = ArimaxFit(None, None, len(pdf), "no_order")
    else:
        fit = fit_arimax(pdf["managed"].to_numpy(float), pdf["organic"].to_numpy(float), *order)
    row.update(
        p=fit.p,
        d=fit.d,
        intercept=fit.intercept,
        beta=fit.beta,
        phi=fit.phi,
        stderr=fit.stderr,
        sigma2=fit.sigma2,
        loglik=fit.loglik,
        tail_u=fit.tail_u,
        status=fit.status,
    )
    return pd.DataFrame([row])


def backtest_series_frame(pdf, keys: list[str], orders: dict[str, tuple[int, int]], horizon: int):
    """Forecasts from each origin of one block of origins of a series.

    ``pdf`` has the series' weeks (``week``, ``managed``, ``organic``) with ``is_origin`` set on those to
    forecast from. Each fit sees the weeks before its origin only, and starts near the one before it.
    """
    import pandas as pd

    pdf = pdf.sort_values("week", ignore_index=True)
    y, x = pdf["managed"].to_numpy(float), pdf["organic"].to_numpy(float)
    order = orders.get(pdf["activation_type"][0])
    near, found = None, []
    for at in np.flatnonzero(pdf["is_origin"]) if order else []:
        fit = fit_arimax(y[:at], x[:at], *order, near=near, errors=False)
        if fit.status != "ok":
            continue
        near = fit.phi
        ahead = pdf.iloc[at : at + horizon]
        u = forecast_residuals(fit.phi, fit.d, fit.tail_u, len(ahead))
        predicted = (fit.intercept or 0.0) + fit.beta * x[at : at + horizon] + u
        found.append(ahead[[*keys, "week"]].assign(origin=pdf["week"][at], predicted=predicted))
    columns = [*keys, "origin", "week", "predicted"]
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)


def tail_of_f(f: float, h: int) -> float:
    """Probability that an F(h, h) variable exceeds ``f``, by the continued fraction of the incomplete beta function."""
    a, x = h / 2, 1 / (1 + f)
    if x > 0.5:  # the fraction converges fast below the middle, and both degrees are equal
        return 1 - tail_of_f(1 / f, h)
    front = math.exp(math.lgamma(2 * a) - 2 * math.lgamma(a) + a * math.log(x) + a * math.log1p(-x)) / a
    value = 1.0
    for m in range(200, 0, -1):
        even = m * (a - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (2 * a + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + even / (1 + odd / value)
    first = -2 * a * x / (a + 1)
    return front / (1 + first / value)


def residual_tests(r: np.ndarray) -> dict[str, float | None]:
    """Ljung-Box (lag 1), Jarque-Bera and variance-ratio statistics of residuals, with p-values; None if undefined."""
    n, h = len(r), round(len(r) / 3)
    found: dict[str, float | None] = {"n": n}
    c = r - r.mean() if n else r
    m2 = float(np.mean(c**2)) if n else 0.0
    if n > 1 and m2 > 0:
        box = n * (n + 2) * float(c[1:] @ c[:-1] / (c @ c)) ** 2 / (n - 1)
        skewness, kurtosis = float(np.mean(c**3)) / m2**1.5, float(np.mean(c**4)) / m2**2
        bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
        # Chi-square tails with one and two degrees of freedom.
        found |= {"ljung_box": box, "ljung_box_p": math.erfc(math.sqrt(box / 2))}
        found |= {"jarque_bera": bera, "jarque_bera_p": math.exp(-bera / 2)}
    first, last = float(r[:h] @ r[:h]), float(r[n - h :] @ r[n - h :])
    if h and first > 0:
        ratio = last / first
        upper = tail_of_f(ratio, h) if ratio > 0 else 1.0
        found |= {"variance_ratio": ratio, "variance_ratio_p": 2 * min(upper, 1 - upper)}
    return found


def standard_residuals(y, x, intercept: float | None, beta: float, phi, sigma2: float, d: int) -> np.ndarray:
    """Errors of one-step predictions from all earlier values, in standard deviations, after the first ``d``."""
    u = np.asarray(y, float) - (intercept or 0.0) - beta * np.asarray(x, float)
    white, _ = _whiten(np.asarray(phi, float), np.diff(u, n=d)[:, None])
    return white[:, 0] / math.sqrt(sigma2)


def diagnose_series_frame(pdf, keys: list[str]):
    """Residual tests of one series: its training weeks, each with the model's estimates."""
    import pandas as pd

    pdf = pdf.sort_values("week")
    m = pdf.iloc[0]
    intercept = None if pd.isna(m["intercept"]) else m["intercept"]
    r = standard_residuals(pdf["managed"], pdf["organic"], intercept, m["beta"], m["phi"], m["sigma2"], int(m["d"]))
    return pd.DataFrame([{k: m[k] for k in keys} | dict.fromkeys(TESTS) | residual_tests(r)])


TESTS = ("n", "ljung_box", "ljung_box_p", "jarque_bera", "jarque_bera_p", "variance_ratio", "variance_ratio_p")
