"""Sources of station catalogs and monthly responses: a live HTTP feed or a recorded one."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import product
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import broadcast_if_small
from skyledger.runtime import create_literal_df, materialize
from skyledger.sources.catalogs import REQUEST_KEY
from skyledger.sources.datasets import DATASET_SCHEMAS
from skyledger.tasks import http


class Feed(Protocol):
    """A source of catalogs and responses. Evaluating a returned DataFrame never triggers another fetch."""

    def catalogs(
        self, months: Sequence[date], networks: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one catalog per network and month, with the ``station_catalogs`` schema."""

    def attempts(self, requests: DataFrame) -> DataFrame:
        """Return all successful and failed attempts for ``requests``, with the ``feed_responses`` schema."""


@dataclass(frozen=True)
class RecordedFeed:
    """Replays stored catalogs and responses. Returns all recorded networks if ``networks`` is omitted."""

    recorded_catalogs: DataFrame
    recorded_attempts: DataFrame

    def catalogs(
        self, months: Sequence[date], networks: Sequence[str] | None = None
    ) -> DataFrame:
        catalogs_df = self.recorded_catalogs.filter(
            F.col("run_month").isin(list(months))
        )
        return (
            catalogs_df
            if networks is None
            else catalogs_df.filter(F.col("network").isin(list(networks)))
        )

    def attempts(self, requests: DataFrame) -> DataFrame:
        responses = self.recorded_attempts.filter(F.col("response_id").isNotNull())
        return responses.join(
            broadcast_if_small(requests.select(*REQUEST_KEY)),
            list(REQUEST_KEY),
            "left_semi",
        )


@dataclass(frozen=True)
class HttpFeed:
    """Fetches on the executors, using at most ``connections`` concurrent connections.

    ``catalog_url`` contains a ``{network}`` placeholder. Each request's query string is appended to ``report_url``.
    """

    spark: SparkSession
    catalog_url: str
    report_url: str
    connections: int = 8
    client: http.RetryingClient = field(default_factory=http.RetryingClient)

    def catalogs(
        self, months: Sequence[date], networks: Sequence[str] | None = None
    ) -> DataFrame:
        if networks is None:
            raise ValueError(
                "A live feed cannot list its networks; name those to fetch"
            )
        requests = [
            (network, month, self.catalog_url.format(network=network))
            for network, month in product(set(networks), set(months))
        ]
        responses = self._fetch(
            create_literal_df(
                self.spark, requests, "network string, run_month date, url string"
            )
        )
        return responses.filter("final").select(
            *DATASET_SCHEMAS["station_catalogs"].names
        )

    def attempts(self, requests: DataFrame) -> DataFrame:
        url = F.concat(F.lit(f"{self.report_url}?"), "query")
        responses = self._fetch(requests.select(*REQUEST_KEY, url.alias("url")))
        return responses.select(*DATASET_SCHEMAS["feed_responses"].names)

    def _fetch(self, requests: DataFrame) -> DataFrame:
        schema = f"{requests.schema.toDDL()}, {http.ATTEMPT_SCHEMA}"
        fetch = partial(http.fetch_urls, client=self.client)
        responses = requests.repartition(self.connections).mapInArrow(fetch, schema)
        # All attempts for a request run sequentially in one task, so later attempts get higher IDs.
        return materialize(
            responses.withColumn("response_id", F.monotonically_increasing_id())
        )
