"""Report requests answered in pages, fetched on the executors.

A report request (one row of a request table, such as the pending requests
of ``adledger.plans.fetch_log``) is answered page by page; each page names
the next one until the last.  ``fetch_pages`` spreads the requests over
tasks by request id and, inside ``mapInPandas``, follows every request's
pages to the end.  Python only moves each delivered record as raw text with
its request id, page and position; parsing into columns is ``from_json`` on
the JVM (``parse_records``).

A page that fails raises, so the task fails and Spark retries it; a retried
task fetches its requests again from the first page and yields the same
rows.  Land the result (``adledger.sinks.landing``) before using it, so a
later failure does not fetch again.  One request's pages are fetched in
sequence by one task, so requests should be planned small (one account and
day range each, as the request planner makes them).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# fetch_page(request, token) -> (records of the page as text, token of the
# next page or None after the last page); the first call gets token None.
PageFetcher = Callable[[dict[str, Any], str | None], tuple[list[str], str | None]]

RECORD_SCHEMA = "request_id string, page_no int, record_no int, record string"


def fetch_pages(requests: DataFrame, fetch_page: PageFetcher, id_col: str = "request_id",
                parallelism: int | None = None) -> DataFrame:
    """One row per delivered record of every request: ``request_id``,
    ``page_no`` and ``record_no`` (both 1-based) and the raw ``record``.

    ``requests`` needs ``id_col`` (unique per request) and whatever fields
    ``fetch_page`` reads; each request row is passed to it as a dict.  A
    page token seen twice for one request is an error rather than an
    endless loop."""
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.repartition(n, F.col(id_col))

    def run(batches: Iterator[Any]) -> Iterator[Any]:
        import pandas as pd

        for batch in batches:
            for request in batch.to_dict("records"):
                if pd.isna(request[id_col]):
                    raise ValueError(f"a request has no {id_col}")
                request_id, token, seen, page_no = str(request[id_col]), None, set(), 0
                while True:
                    page_no += 1
                    records, token = fetch_page(request, token)
                    if records:
                        yield pd.DataFrame({"request_id": request_id, "page_no": page_no,
                                            "record_no": range(1, len(records) + 1), "record": list(records)})
                    if token is None:
                        break
                    if token in seen:
                        raise RuntimeError(f"request {request_id}: page token {token!r} repeats")
                    seen.add(token)

    return spread.mapInPandas(run, RECORD_SCHEMA)


def parse_records(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Fetched JSON records as typed columns under ``schema``, keeping the
    request id, page and position; a record that is not valid JSON fails
    the read."""
    parsed = F.from_json("record", schema, {"mode": "FAILFAST"}).alias("r")
    return records.select("request_id", "page_no", "record_no", parsed).select(
        "request_id", "page_no", "record_no", "r.*")
