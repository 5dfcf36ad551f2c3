"""Per-station linear regression, with shrinkage towards the global fit for stations with few reports."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.operators.skew import materialize_lookup

# Weight of the global fit in each station's regression, as an equivalent number of reports.
PRIOR_REPORTS = 10.0

# Sums over a station's data points that are needed to fit its regression.
SUFFICIENT_STATS = ("n", "x", "y", "xx", "xy", "yy")

Number = Column | float


class LinearFit(NamedTuple):
    """Regression coefficients and residual variance: floats for the global fit, columns for per-station fits."""

    intercept: Number = 0.0
    slope: Number = 0.0
    variance: Number = 0.0

    def as_struct(self) -> Column:
        """Return the intercept, slope and variance as a struct column."""
        return F.struct(
            *(F.lit(value).alias(name) for name, value in self._asdict().items())
        )


class StationRegressions(NamedTuple):
    """Per-station fits, with one column per named regression, and the corresponding global fits."""

    stations: DataFrame
    common: dict[str, LinearFit]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the fits on ``station``, adding one column per regression. Unseen stations get the global fits."""
        fit_columns = {
            name: F.coalesce(name, fit.as_struct()) for name, fit in self.common.items()
        }
        return df.join(self.stations, "station", "left").withColumns(fit_columns)


def fit_station_regressions(
    df: DataFrame, variables: Mapping[str, tuple[Column, Column]]
) -> StationRegressions:
    """Fit a per-station ridge regression of ``y`` on ``x`` for each named ``(x, y)`` pair.

    ``x`` should be scaled to roughly [-1, 1]. Each fit needs only six sums per station, so the reports are
    scanned once and never shuffled.
    """
    points = df.select(
        "station", *(F.array(x, y).alias(name) for name, (x, y) in variables.items())
    )
    agg_exprs = {}
    for name in variables:
        x, y = F.col(name)[0], F.col(name)[1]
        terms = (F.lit(1.0), x, y, x * x, x * y, y * y)
        is_complete = x.isNotNull() & y.isNotNull()
        agg_exprs |= {
            f"{name}_{stat}": F.sum(F.when(is_complete, term).otherwise(0.0))
            for stat, term in zip(SUFFICIENT_STATS, terms)
        }
    station_stats = points.groupBy("station").agg(
        *(expr.alias(column) for column, expr in agg_exprs.items())
    )
    observation = Observation()
    station_stats = materialize_lookup(
        station_stats.observe(
            observation, *(F.sum(column).alias(column) for column in agg_exprs)
        )
    )
    global_stats = observation.get

    global_fits, station_fits = {}, []
    for name in variables:
        columns = [f"{name}_{stat}" for stat in SUFFICIENT_STATS]
        global_fits[name] = _solve_ridge(
            LinearFit(), *(global_stats[column] or 0.0 for column in columns)
        )
        station_fits.append(
            _solve_ridge(global_fits[name], *map(F.col, columns))
            .as_struct()
            .alias(name)
        )
    return StationRegressions(
        station_stats.select("station", *station_fits), global_fits
    )


def predict_linear(fit: Column, x: Column) -> Column:
    """Evaluate a linear fit at ``x``."""
    return fit["intercept"] + fit["slope"] * x


def _solve_ridge(
    prior: LinearFit,
    n: Number,
    sum_x: Number,
    sum_y: Number,
    sum_xx: Number,
    sum_xy: Number,
    sum_yy: Number,
) -> LinearFit:
    """Solve the two normal equations from the sums over ``n`` points, regularised towards ``prior``."""
    reg_n = n + PRIOR_REPORTS
    reg_xx = sum_xx + PRIOR_REPORTS
    reg_y = sum_y + PRIOR_REPORTS * prior.intercept
    reg_xy = sum_xy + PRIOR_REPORTS * prior.slope
    slope = (reg_n * reg_xy - sum_x * reg_y) / (reg_n * reg_xx - sum_x * sum_x)
    intercept = (reg_y - slope * sum_x) / reg_n
    squared_error = (
        sum_yy
        + intercept * (intercept * n - 2 * sum_y)
        + slope * (slope * sum_xx + 2 * (intercept * sum_x - sum_xy))
    )
    return LinearFit(
        intercept, slope, (squared_error + PRIOR_REPORTS * prior.variance) / reg_n
    )
