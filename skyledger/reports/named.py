"""Registry of named audits and weather reports built from a warehouse's bronze and fact tables."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.audits import deliveries, load_effects, plausibility, profiles
from skyledger.reports import climate, histories, nearby, timelines, wind
from skyledger.sources.warehouse import Warehouse

BRONZE = ("bronze",)
FACT = ("fact",)
BOTH = ("bronze", "fact")


class Report(NamedTuple):
    """A report's builder function and the names of its input warehouse tables."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]


REPORTS = {
    "late-reports": Report(load_effects.late_reports, BOTH),
    "fill-preview": Report(load_effects.preview_fills, BOTH),
    "fill-accuracy": Report(load_effects.compare_fill_methods, BOTH),
    "drift": Report(load_effects.drift_from_means, BOTH),
    "freshness": Report(deliveries.freshness, BOTH),
    "impossible-readings": Report(plausibility.impossible_readings, BRONZE),
    "stuck-thermometers": Report(plausibility.stuck_periods, BRONZE),
    "outages": Report(timelines.outages, BRONZE),
    "spikes": Report(timelines.spikes, BRONZE),
    "interpolated-gaps": Report(timelines.interpolate, BRONZE),
    "neighbour-fills": Report(nearby.fill_from_neighbours, BRONZE),
    "clipped-means": Report(profiles.clipped_means, BRONZE),
    "quantiles": Report(profiles.station_quantiles, BRONZE),
    "flight-categories": Report(climate.hours_by_flight_category, BRONZE),
    "wind-roses": Report(wind.wind_roses, BRONZE),
    "prevailing-winds": Report(wind.prevailing_winds, BRONZE),
    "daily-weather": Report(climate.daily_weather, FACT),
    "weekly-weather": Report(climate.weekly_rollup, FACT),
    "phenomena": Report(climate.phenomena_counts, FACT),
    "positions": Report(histories.position_history, FACT),
    "nearest-stations": Report(nearby.backup_candidates, FACT),
    "station-groups": Report(nearby.backup_groups, FACT),
}


def build_report(
    warehouse: Warehouse, name: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Build one of the :data:`REPORTS` from the full fact table and the given bronze run ``months`` (default: all)."""
    build, tables = REPORTS[name]
    readers = {
        "bronze": lambda: warehouse.bronze.read(months),
        "fact": warehouse.fact.read,
    }
    return build(*(readers[table]() for table in tables))
