"""Per-product daily demand models: automatic ARIMA-type fits with a weekly effect.

Spark shuffles the dense daily series once by product and hands each series
to a NumPy fit inside `applyInPandas`; a series is one product's calendar, so
its size is bounded by the number of days whatever the data volume. The fit
stores its state as one row per product, and forecasting maps over that
model table with `mapInPandas`.

Method per series:
1. A weekday effect (day-of-week means around the overall mean) is removed
   when it explains at least 5% of the variance; holiday dates, when given,
   get one additive effect.
2. The order of differencing d (0-2) is chosen by repeated KPSS level tests
   (Kwiatkowski et al., 1992) at the 5% level.
3. ARMA(p, q) orders p <= 5, q <= 2 are estimated by the two-step
   Hannan-Rissanen regression (1982) on a common sample and chosen by AICc
   (as in Hyndman and Khandakar, 2008) among the fits that are stationary
   and invertible (all polynomial roots checked), so no forecast explodes. A drift term is kept for d = 1 when
   the mean difference is significant.
4. Forecast errors come from the psi weights of the fitted ARIMA, so the
   standard error never decreases with the horizon.
Short, constant or all-zero series fall back to a mean model (p = d = q = 0).
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fitting functions run in Python workers; shipping this module by value
# means executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_SCHEMA = (
    "product_id string, p int, d int, q int, has_drift boolean, aic double, variance double, "
    "training_days int, last_training_date date, log_likelihood double, seasonal_periods array<string>, "
    "has_holiday_effect boolean, error_message string, intercept double, ar array<double>, ma array<double>, "
    "weekly array<double>, holiday_effect double, tail_z array<double>, tail_e array<double>, "
    "tail_x array<double>")

FORECAST_SCHEMA = (
    "product_id string, forecast_timestamp timestamp, forecast_value double, standard_error double, "
    "confidence_level double, prediction_interval_lower_bound double, prediction_interval_upper_bound double")

MIN_DAYS = 28
MAX_P, MAX_Q, MAX_D = 5, 2, 2
KPSS_CRITICAL_5PCT = 0.463


def _kpss_level(x: np.ndarray) -> float:
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    lrv = float(np.dot(e, e)) / n
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(np.dot(e[k:], e[:-k])) / n
    if lrv <= 0:
        return 0.0
    return float(np.dot(s, s)) / (n * n * lrv)


def _lagged(z: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([z[start - i:len(z) - i] for i in range(1, lags + 1)]) if lags else np.empty(
        (len(z) - start, 0))


def _inside_unit_circle(poly_tail: list[float], sign: float, margin: float = 0.995) -> bool:
    """True when every root of x^k + sign*(c1 x^(k-1) + ... + ck) lies strictly inside the unit circle.

    With sign -1 and AR coefficients this is stationarity; with sign +1 and
    MA coefficients it is invertibility.
    """
    if not poly_tail:
        return True
    roots = np.roots([1.0] + [sign * c for c in poly_tail])
    return bool(np.all(np.abs(roots) < margin))


def _hannan_rissanen(z: np.ndarray, with_const: bool):
    """Best (p, q) by AICc: returns dict with coefficients, residual tail, sigma2, loglik, aic."""
    n = len(z)
    m = int(min(10, max(MAX_P, n // 5)))
    if n <= m + MAX_Q + 10:
        return None
    # Step 1: long autoregression for the innovations.
    xl = _lagged(z, m, m)
    xl = np.column_stack([np.ones(len(xl)), xl])
    beta, *_ = np.linalg.lstsq(xl, z[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = z[m:] - xl @ beta
    start = m + MAX_Q
    target = z[start:]
    best = None
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            cols = [np.ones(len(target))] if with_const else []
            if p:
                cols.append(_lagged(z, p, start))
            if q:
                cols.append(_lagged(e, q, start))
            design = np.column_stack(cols) if cols else np.empty((len(target), 0))
            if design.shape[1]:
                coef, *_ = np.linalg.lstsq(design, target, rcond=None)
                resid = target - design @ coef
            else:
                coef, resid = np.empty(0), target.copy()
            off = 1 if with_const else 0
            ar, ma = coef[off:off + p].tolist(), coef[off + p:off + p + q].tolist()
            if not (_inside_unit_circle(ar, -1.0) and _inside_unit_circle(ma, 1.0)):
                continue
            nn = len(target)
            sigma2 = float(np.dot(resid, resid)) / nn
            if sigma2 <= 1e-12:
                sigma2 = 1e-12
            k = design.shape[1] + 1
            loglik = -0.5 * nn * (np.log(2 * np.pi * sigma2) + 1)
            aicc = -2 * loglik + 2 * k + (2 * k * (k + 1)) / max(nn - k - 1, 1)
            if best is None or aicc < best["aicc"] - 1e-9:
                full_resid = e.copy()
                full_resid[start:] = resid
                best = {"p": p, "q": q, "aicc": aicc, "aic": -2 * loglik + 2 * k, "loglik": loglik,
                        "sigma2": sigma2, "const": float(coef[0]) if with_const else 0.0,
                        "ar": ar, "ma": ma,
                        "resid": full_resid}
    return best


def _mean_model(pid, y, last_date, weekly, holiday_effect, seasonal, has_holiday, error=None):
    n = len(y)
    mu = float(np.mean(y)) if n else 0.0
    var = float(np.var(y)) if n else 0.0
    sigma2 = max(var, 0.0)
    if sigma2 > 0:
        loglik = -0.5 * n * (np.log(2 * np.pi * sigma2) + 1)
        aic = float(-2 * loglik + 4)
    else:
        loglik, aic = 0.0, 0.0
    return {"product_id": pid, "p": 0, "d": 0, "q": 0, "has_drift": False, "aic": aic, "variance": sigma2,
            "training_days": n, "last_training_date": last_date, "log_likelihood": float(loglik),
            "seasonal_periods": seasonal, "has_holiday_effect": has_holiday, "error_message": error,
            "intercept": mu, "ar": [], "ma": [], "weekly": weekly, "holiday_effect": holiday_effect,
            "tail_z": [], "tail_e": [], "tail_x": []}


def fit_series(pid: str, dates: pd.Series, y: np.ndarray, holidays: frozenset = frozenset()) -> dict:
    """Fit one daily series (dates ascending, no gaps) and return its model row."""
    n = len(y)
    last_date = dates.iloc[-1] if n else None
    zero_week = [0.0] * 7
    if n < MIN_DAYS or np.allclose(y, y[0]):
        return _mean_model(pid, y, last_date, zero_week, 0.0, [], False)
    try:
        dow = np.array([d.weekday() for d in dates])
        x = y.astype(float).copy()
        holiday_effect, has_holiday = 0.0, False
        if holidays:
            is_h = np.array([d in holidays for d in dates])
            if is_h.any() and (~is_h).any():
                holiday_effect = float(x[is_h].mean() - x[~is_h].mean())
                x = x - holiday_effect * is_h
                has_holiday = True
        weekly = np.array([x[dow == k].mean() if (dow == k).any() else x.mean() for k in range(7)]) - x.mean()
        deseason = x - weekly[dow]
        strength = 1.0 - np.var(deseason) / np.var(x) if np.var(x) > 0 else 0.0
        seasonal = ["WEEKLY"] if strength >= 0.05 else []
        if not seasonal:
            weekly = np.zeros(7)
            deseason = x
        d, z = 0, deseason
        while d < MAX_D and len(z) > MIN_DAYS and _kpss_level(z) > KPSS_CRITICAL_5PCT:
            z = np.diff(z)
            d += 1
        drift = False
        with_const = True
        if d >= 1:
            se = np.std(z) / np.sqrt(len(z)) if len(z) > 1 else 0.0
            drift = bool(d == 1 and se > 0 and abs(np.mean(z)) > 2 * se)
            with_const = drift
        fit = _hannan_rissanen(z, with_const)
        if fit is None:
            return _mean_model(pid, y, last_date, weekly.tolist(), holiday_effect, seasonal, has_holiday)
        p, q = fit["p"], fit["q"]
        # The last `d` levels of each differencing stage, innermost first, to integrate forecasts back.
        tails_x = []
        cur = deseason
        for _ in range(d):
            tails_x.append(float(cur[-1]))
            cur = np.diff(cur)
        return {"product_id": pid, "p": p, "d": d, "q": q, "has_drift": drift, "aic": float(fit["aic"]),
                "variance": float(fit["sigma2"]), "training_days": n, "last_training_date": last_date,
                "log_likelihood": float(fit["loglik"]), "seasonal_periods": seasonal,
                "has_holiday_effect": has_holiday, "error_message": None, "intercept": fit["const"],
                "ar": [float(v) for v in fit["ar"]], "ma": [float(v) for v in fit["ma"]],
                "weekly": [float(v) for v in weekly], "holiday_effect": holiday_effect,
                "tail_z": [float(v) for v in z[len(z) - p:]] if p else [],
                "tail_e": [float(v) for v in fit["resid"][len(z) - q:]] if q else [], "tail_x": tails_x}
    except (np.linalg.LinAlgError, ValueError, FloatingPointError) as exc:
        return _mean_model(pid, y, last_date, zero_week, 0.0, [], False, error=str(exc)[:200])


def _psi(ar: list[float], ma: list[float], d: int, h: int) -> np.ndarray:
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i, phi in enumerate(ar, start=1):
            if j - i >= 0:
                v += phi * psi[j - i]
        psi[j] = v
    for _ in range(d):
        psi = np.cumsum(psi)
    return psi


def _floats(v) -> list[float]:
    return [] if v is None else [float(x) for x in v]


def forecast_model(row: dict, horizon: int, confidence: float, holidays: frozenset = frozenset()) -> list[dict]:
    """`horizon` daily forecasts after the model's last training date."""
    last = row["last_training_date"]
    if last is None:
        return []
    ar, ma = _floats(row["ar"]), _floats(row["ma"])
    d = int(row["d"])
    z_hist = _floats(row["tail_z"])
    e_hist = _floats(row["tail_e"])
    c = float(row["intercept"] or 0.0)
    zf = []
    for _ in range(horizon):
        v = c
        for i, phi in enumerate(ar, start=1):
            v += phi * (z_hist[-i] if i <= len(z_hist) else 0.0)
        for j, theta in enumerate(ma, start=1):
            v += theta * (e_hist[-j] if j <= len(e_hist) else 0.0)
        zf.append(v)
        z_hist.append(v)
        e_hist.append(0.0)
    path = np.array(zf)
    tails = _floats(row["tail_x"])
    for level in reversed(tails[:d]):
        path = level + np.cumsum(path)
    weekly = _floats(row["weekly"]) or [0.0] * 7
    sigma2 = max(float(row["variance"] or 0.0), 0.0)
    se = np.sqrt(sigma2 * np.cumsum(_psi(ar, ma, d, horizon) ** 2))
    zq = NormalDist().inv_cdf(0.5 + confidence / 2.0)
    out = []
    for h in range(1, horizon + 1):
        day = last + dt.timedelta(days=h)
        value = float(path[h - 1]) + weekly[day.weekday()]
        if day in holidays:
            value += float(row["holiday_effect"] or 0.0)
        s = float(se[h - 1])
        out.append({"product_id": row["product_id"],
                    "forecast_timestamp": dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc),
                    "forecast_value": value, "standard_error": s, "confidence_level": confidence,
                    "prediction_interval_lower_bound": value - zq * s,
                    "prediction_interval_upper_bound": value + zq * s})
    return out


def train_demand_model(series: DataFrame, holidays: Iterable[dt.date] | None = None,
                       product_col: str = "product_id", date_col: str = "sales_date",
                       units_col: str = "daily_units_sold") -> DataFrame:
    """One model row per product from a daily series (rows per date are summed).

    `holidays` is a small calendar of dates (bounded by years x holidays per
    year) shipped to every task with the function.
    """
    hol = frozenset(holidays or ())
    daily = (series.groupBy(F.col(product_col).alias("product_id"), F.col(date_col).alias("sales_date"))
             .agg(F.sum(units_col).cast("double").alias("units")))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sales_date")
        dates = pd.Series(pd.to_datetime(pdf["sales_date"]).dt.date.values)
        row = fit_series(pdf["product_id"].iloc[0], dates, pdf["units"].to_numpy(dtype=float), hol)
        return pd.DataFrame([row])

    return daily.groupBy("product_id").applyInPandas(fit, MODEL_SCHEMA)


def forecast_demand(models: DataFrame, horizon: int = 14, confidence: float = 0.90,
                    holidays: Iterable[dt.date] | None = None) -> DataFrame:
    """Point forecasts with normal prediction intervals, `horizon` rows per model row."""
    hol = frozenset(holidays or ())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                if isinstance(rec["last_training_date"], pd.Timestamp):
                    rec["last_training_date"] = rec["last_training_date"].date()
                rows.extend(forecast_model(rec, horizon, confidence, hol))
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in FORECAST_SCHEMA.split(", ")])

    return models.mapInPandas(run, FORECAST_SCHEMA)


def evaluate_demand_model(models: DataFrame) -> DataFrame:
    """Diagnostics of each product's chosen model."""
    return models.select("product_id", "p", "d", "q", "has_drift", "log_likelihood", "aic", "variance",
                         "seasonal_periods", "has_holiday_effect", "error_message")


def model_summary(models: DataFrame) -> DataFrame:
    """The public columns of the model table."""
    return models.select("product_id", "p", "d", "q", "has_drift", "aic", "variance", "training_days",
                         "last_training_date")


def sparse_to_dense(features: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Sum a sparse per-region daily table per product and date, zero-filled from each product's first date
    to the global last date.

    Zero-filled days take many times the room of the few bytes they are stored in. So products are dealt out by the days they
    will have, about `rows_per_task` a task, and are filled only there; a fit per product needs no further shuffle.
    """
    daily = (features.filter(F.col("product_id").isNotNull())
             .groupBy("product_id", "sales_date").agg(F.sum("daily_units_sold").alias("daily_units_sold")))
    lo, hi, products = features.agg(F.min("sales_date"), F.max("sales_date"), F.approx_count_distinct("product_id")).first()
    if hi is None:
        return daily
    tasks = 1 + products * ((hi - lo).days + 1) // rows_per_task
    series = (daily.filter(F.col("sales_date").isNotNull()).repartition(tasks, "product_id").groupBy("product_id")
              .agg(F.min("sales_date").alias("_first"),
                   F.map_from_entries(F.collect_list(F.struct("sales_date", "daily_units_sold"))).alias("_days")))
    grid = series.select("product_id", "_days", F.explode(F.sequence("_first", F.lit(hi))).alias("sales_date"))
    return grid.select("product_id", "sales_date",
                       F.coalesce(F.col("_days")[F.col("sales_date")], F.lit(0).cast("long")).alias("daily_units_sold"))


def demand_forecast_dashboard(forecasts: DataFrame, products: DataFrame, positions: DataFrame,
                              last_training_date: dt.date | None) -> DataFrame:
    """Forecast units and revenue per product and day against current stock, with cover and risk."""
    f = forecasts.withColumn("forecast_date", F.to_date("forecast_timestamp"))
    if last_training_date is not None:
        f = f.filter(F.col("forecast_date") > F.lit(last_training_date))
    stock = positions.groupBy("product_id").agg(F.sum("current_stock").alias("_stock"),
                                                F.sum("warehouse_stock").alias("_wh"),
                                                F.sum("reorder_level").alias("_lvl"))
    prod = products.select(F.col("product_id").alias("_pid"), "product_name", "category", "sub_category", "brand",
                           "selling_price")
    out = f.join(prod, f["product_id"] == prod["_pid"], "left").join(stock, "product_id", "left")
    units = F.greatest(F.col("forecast_value"), F.lit(0.0))
    cur = F.coalesce("_stock", F.lit(0).cast("long"))
    status = (F.when(cur == 0, "Critical Stock Risk").when(cur < units * 3, "High Stock Risk")
              .when(cur < units * 7, "Medium Stock Risk").otherwise("Sufficient Stock"))
    return out.select(
        "forecast_date", "product_id", "product_name", "category", "sub_category", "brand",
        units.alias("forecasted_units"),
        F.greatest(F.col("prediction_interval_lower_bound"), F.lit(0.0)).alias("forecast_lower_bound"),
        F.greatest(F.col("prediction_interval_upper_bound"), F.lit(0.0)).alias("forecast_upper_bound"),
        "selling_price", (units * F.col("selling_price").cast("double")).alias("forecasted_revenue"),
        cur.alias("current_stock"), F.coalesce("_wh", F.lit(0).cast("long")).alias("warehouse_stock"),
        F.coalesce("_lvl", F.lit(0).cast("long")).alias("reorder_level"),
        F.try_divide(cur.cast("double"), units).alias("estimated_stock_coverage_days"),
        status.alias("forecast_inventory_status"))


def forecast_category_summary(dashboard: DataFrame) -> DataFrame:
    """Units, revenue and high-risk products by forecast day and category."""
    agg = dashboard.groupBy("forecast_date", "category").agg(
        F.round(F.sum("forecasted_units"), 2).alias("forecasted_units"),
        F.round(F.sum("forecasted_revenue"), 2).alias("forecasted_revenue"),
        F.count_if(F.col("forecast_inventory_status").isin("Critical Stock Risk", "High Stock Risk"))
        .alias("high_risk_products"))
    return agg.orderBy(F.col("forecast_date"), F.col("forecasted_revenue").desc_nulls_last())


def regional_demand_forecast(dashboard: DataFrame, features: DataFrame) -> DataFrame:
    """Split each product's daily forecast across regions by its historical share of units."""
    by_region = features.groupBy("product_id", "region").agg(F.sum("daily_units_sold").alias("_u"))
    totals = by_region.groupBy("product_id").agg(F.sum("_u").alias("_t"))
    share = (by_region.join(totals, "product_id")
             .select("product_id", "region", F.try_divide(F.col("_u").cast("double"), F.col("_t").cast("double"))
                     .alias("regional_share"))
             .filter(F.col("regional_share") > 0))
    out = dashboard.select("forecast_date", "product_id", "forecasted_units", "forecasted_revenue").join(
        share, "product_id")
    return out.select("forecast_date", "product_id", "region", "regional_share",
                      (F.col("forecasted_units") * F.col("regional_share")).alias("forecasted_units"),
                      (F.col("forecasted_revenue") * F.col("regional_share")).alias("forecasted_revenue"))
