"""Fetching forecast-API replies, trying failed requests again.

Requests are sent in rounds. In a round every pending request is sent once by
the task that holds it, and what came back is written to the archive before
anything else reads it. The next round sends only the requests whose archived
attempt failed in a way that may pass. So nothing that comes after a round,
such as a task that runs again or a later step that fails, sends a request
a second time, and a lost executor costs only what it was just sending.

How requests are sent is a parameter: over HTTP, or from a log of recorded
calls (to repeat a past run).
"""

import datetime as dt
import hashlib
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup import schemas
from wxrollup.operators.validate import is_json

#: transport(url, timeout_seconds) -> (status or None, body or None, error or None)
Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]

#: sender(requests, attempt): one row for each request (location_id, obs_date, url), with what came back.
Sender = Callable[[DataFrame, int], DataFrame]

_REQUEST = ["location_id", "obs_date", "url"]
_REPLY = ["call_id", "status", "body", "error", "received_at"]
_SENT = "location_id bigint, obs_date date, url string, call_id bigint, status int, body string, error string, received_at timestamp"


def http_get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One GET with a timeout; HTTP errors keep their status and body,
    network errors give a null status and the error text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, body, str(e)
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return None, None, str(e)


def _call_id(url: str, at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{url}|{at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def over_http(transport: Transport = http_get, timeout: float = 30.0, partitions: int | None = None) -> Sender:
    """Sends requests over the network, as many at a time as there are tasks: ``partitions`` if given."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for request in batch[_REQUEST].itertuples(index=False, name=None):
                status, body, error = transport(request[2], timeout)
                at = dt.datetime.now(dt.timezone.utc)
                rows.append((*request, _call_id(request[2], at), status, body, error, at))
            yield pd.DataFrame(rows, columns=_REQUEST + _REPLY).astype({"status": "Int32"})

    def send(requests: DataFrame, _attempt: int) -> DataFrame:
        return (requests.repartition(partitions) if partitions else requests).mapInPandas(run, _SENT)
    return send


def from_log(calls: DataFrame) -> Sender:
    """Answers a request's n-th attempt with the n-th call of its URL in a call log.

    Calls count by call_id (copies are one) in the order they were sent. Past
    the last one no reply comes: all reply columns are null.
    """
    order = Window.partitionBy("url").orderBy("requested_at", "call_id")

    def send(requests: DataFrame, attempt: int) -> DataFrame:
        asked = calls.join(requests.select("url").distinct(), "url", "left_semi")
        nth = (asked.withColumn("n", F.dense_rank().over(order)).where(F.col("n") == attempt)
               .select("url", *_REPLY).dropDuplicates(["url"]))
        return requests.join(nth, "url", "left").select(*_REQUEST, *_REPLY)
    return send


def may_pass() -> Column:
    """Whether a reply is worth another attempt: none came, too many requests, a server error, or a broken body."""
    status = F.col("status")
    return status.isNull() | (status == 429) | status.between(500, 599) | ((status == 200) & ~is_json(F.col("body")))


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Every archived attempt, bodies as received; filters on obs_date, run and attempt prune folders."""
    return spark.read.schema(schemas.ATTEMPTS).option("basePath", path).parquet(path)


def fetch(requests: DataFrame, send: Sender, archive: str, retries: int = 2, wait: float = 2.0) -> DataFrame:
    """The attempts made for ``requests`` (location_id, obs_date, url), read back from ``archive``.

    A request whose reply may pass is sent again, ``wait`` seconds after the
    round before, at most ``retries`` times. Attempts are numbered from 1 and
    added to the archive by requested day; those of earlier runs stay.
    """
    spark, run, pending = requests.sparkSession, uuid.uuid4().hex, requests.select(*_REQUEST)
    for attempt in range(1, retries + 2):
        if attempt > 1:
            if pending.isEmpty():
                break
            time.sleep(wait)
        (send(pending, attempt).withColumns({"run": F.lit(run), "attempt": F.lit(attempt)})
         .write.mode("append").partitionBy("obs_date", "run", "attempt").parquet(archive))
        made = read_attempts(spark, archive).where(F.col("run") == run)
        pending = made.where((F.col("attempt") == attempt) & may_pass()).select(*_REQUEST)
    return made
