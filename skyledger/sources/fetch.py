"""Calls the current-conditions service once per planned query and lands the answers.

Calls run inside executors (``mapInPandas`` over the fetch plan), spread over
``parallelism`` partitions, which also caps how many calls run at once.  The
answers are written to the landing folder in the same job and read back from
there, so later actions never call the service again.  The access key is
passed to the transport only; it never appears in a column or a message.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import API_RESPONSES_SCHEMA

TIMEOUT_SECONDS = 15
# Status recorded when no HTTP answer arrived (timeout, refused connection).
NO_ANSWER_STATUS = 0

# (url, query parameters, headers, timeout) -> (HTTP status, body text or None)
Transport = Callable[[str, dict, dict | None, float], tuple[int, str | None]]


def http_transport(url: str, params: dict, headers: dict | None,
                   timeout: float) -> tuple[int, str | None]:
    """One GET with the standard library; HTTP errors keep their status and body."""
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}",
                                     headers=headers or {})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (OSError, http.client.HTTPException):
        return NO_ANSWER_STATUS, None


_FETCHED_SCHEMA = "location_id bigint, query string, status_code int, fetched_at timestamp, " \
                  "payload string"


def _caller(api_key: str, base_url: str, params: dict | None, headers: dict | None,
            transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for location_id, query in zip(batch["location_id"], batch["query"]):
                query_params = {"access_key": api_key, "query": query, **(params or {})}
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status, body = transport(base_url, query_params, headers, TIMEOUT_SECONDS)
                out.append((int(location_id), query, int(status), fetched_at, body))
            yield pd.DataFrame(out, columns=["location_id", "query", "status_code",
                                             "fetched_at", "payload"])
    return call_all


def fetch_observations(plan: DataFrame, landing_dir: str, api_key: str, batch_key: str,
                       base_url: str, params: dict | None = None,
                       headers: dict | None = None, transport: Transport | None = None,
                       parallelism: int = 8) -> DataFrame:
    """Fetches every (location_id, query) of ``plan`` once and lands the answers.

    Returns the landed rows with the api_responses columns.  Raises when the
    access key is missing.
    """
    if not api_key:
        raise ValueError("an access key is required")
    call_all = _caller(api_key, base_url, params, headers, transport or http_transport)
    fetched = plan.select("location_id", "query").repartition(parallelism) \
        .mapInPandas(call_all, _FETCHED_SCHEMA)
    response_id = F.xxhash64(F.lit(batch_key), F.col("location_id")) \
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    landed = fetched.select(response_id.alias("response_id"), "query", "status_code",
                            "fetched_at", F.current_timestamp().alias("landed_at"), "payload")
    target = f"{landing_dir.rstrip('/')}/fetch={batch_key}"
    landed.write.mode("errorifexists").parquet(target)
    return plan.sparkSession.read.schema(API_RESPONSES_SCHEMA).parquet(target)

