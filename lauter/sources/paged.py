"""The interface for paginated sources, and an implementation that replays request logs."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from lauter.sources.tables import read_table


class PagedSource(Protocol):
    """Transport interface for loading any number of endpoints, each in one or more runs.

    A load reads each result more than once, so results must be backed by storage rather than network calls.

    Attributes:
        stops_at_success: whether an attempt without an error status is always the last for its page and
            appears only once. If so, a load can select each page's body without shuffling it.
    """

    stops_at_success: bool

    def probes(self) -> DataFrame:
        """Return health probe responses, using the `api_probes` schema."""

    def runs(self) -> DataFrame:
        """Return each run with its metadata response, using the `load_runs` schema."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return all attempts for the `(source_id, run_id, page, per_page)` requests, using the `api_pages` schema.

        A request may have no response. Responses with no matching request are ignored.
        """


@dataclass(frozen=True)
class ReplaySource:
    """Replays responses from the request logs in a data directory, to rebuild layers or audit past runs."""

    stops_at_success: ClassVar[bool] = False

    spark: SparkSession
    data_dir: str

    def probes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "api_probes")

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "load_runs")

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return the full log. Joining it to the requests is cheaper after the bodies have been summarized."""
        return read_table(self.spark, self.data_dir, "api_pages", spread=True)
