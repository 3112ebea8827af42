"""The paged ride API: fetching pages and turning page bodies into rides.

Pages are numbered from 1; each holds a JSON array of ride records and a run
of pages ends at the first empty page. :func:`land_new_pages` stores the pages
that are new since its last run, fetched by the executors;
:func:`ride_records` turns stored pages into one typed row per record with
snake_case names, and :func:`load_new_rides` does both.
"""

from __future__ import annotations

import json
import re
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_timestamp
from ..schemas import API_RIDE_FIELDS
from .versions import Version

_CAPITAL_AFTER_LOWER = re.compile(r"(?<=[a-z0-9])([A-Z])")
_REPEATED_UNDERSCORES = re.compile(r"_+")


def snake_case(name: str) -> str:
    """'Trip_Pickup_DateTime' -> 'trip_pickup_date_time': an underscore before
    each capital following a lower-case letter or digit, lower case, repeated
    underscores collapsed."""
    return _REPEATED_UNDERSCORES.sub("_", _CAPITAL_AFTER_LOWER.sub(r"_\1", name).lower())


_TIME_FIELDS = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")


def ride_records(pages: DataFrame, body: str = "body", page: str = "page_number", keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of every page (a record repeated on two pages gives
    two rows), with snake_case names, timestamps for the trip times, the
    source page number and the page's columns ``keep``."""
    records = pages.select(F.col(page).cast("long").alias("page_number"), *keep,
                           F.explode(F.from_json(F.col(body), T.ArrayType(API_RIDE_FIELDS)))
                           .alias("r"))
    cols = [F.col("page_number"), *map(F.col, keep)]
    for field in API_RIDE_FIELDS.fields:
        value = F.col(f"r.{field.name}")
        if field.name in _TIME_FIELDS:
            value = parse_timestamp(value)
        cols.append(value.alias(snake_case(field.name)))
    return records.select(*cols)


# -- fetching pages --------------------------------------------------------------------

#: Pages that one task fetches in turn, and tasks at once when a long run is read.
PAGES_PER_TASK = 16
MAX_TASKS = 256
_END = "end"
_PAGES = "page_number long, body string, records long, block string"


def fetch_page(url: str, timeout: float = 30.0) -> str | None:
    """Body text at ``url`` (http or file), None if there is no such page."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        if e.code == 404:
            return None
        raise
    except urllib.error.URLError as e:
        if isinstance(e.reason, FileNotFoundError):
            return None
        raise


def _fetch_blocks(url: str, fetch: Callable[[str], str | None], grown_page: int, seen: int, load: str):
    """Rows of the pages whose numbers come in, one at a time, up to the first empty one, which
    gets a row with no body in a block marked as the end. Of ``grown_page`` only the records
    after the first ``seen`` count."""
    schema = pa.schema([("page_number", pa.int64()), ("body", pa.string()), ("records", pa.int64()), ("block", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ended = None, False
        for page in (number for batch in batches for number in batch["id"].to_pylist()):
            block = block or f"{page:012d}-{load}"
            if ended:
                continue
            body = fetch(url.format(page=page))
            records = json.loads(body) if body else []
            if not isinstance(records, list):
                raise ValueError(f"page {page} of {url} is no list of records")
            row = {"page_number": page, "body": body, "records": len(records), "block": block}
            if page == grown_page:
                if len(records) <= seen:
                    continue
                row["body"] = json.dumps(records[seen:])
            elif not records:
                row |= {"body": None, "block": f"{page:012d}-{_END}"}
                ended = True
            yield pa.RecordBatch.from_pylist([row], schema)

    return rows


def land_new_pages(spark: SparkSession, url: str, root: str, base_page: int = 1, page_size: int = 1000,
                   pages_per_task: int = PAGES_PER_TASK, fetch: Callable[[str], str | None] = fetch_page) -> Version:
    """Store the pages of ``url`` (which holds ``{page}``) that ``root`` doesn't have yet.

    Tasks fetch blocks of pages, and each stops at its first empty page. While none is found,
    the next step takes twice as many blocks. What lies behind the first empty page is not
    kept. Every step is stored before the next, so a run that breaks off goes on from there,
    and no page is fetched twice, except the last one if it had fewer than ``page_size``
    records: those added to it since are stored as a row of their own.

    ``fetch`` returns the body of a URL, or None if there is no such page. Give your own for an
    API that wants a key or a pause between calls.
    """
    stored, tasks = Version(spark, root), 1
    pages = stored.read("pages")
    last = pages.agg(F.max(F.struct("page_number", "records")).alias("last")).first()["last"] if pages else None
    grown, seen = (last["page_number"], last["records"]) if last and last["records"] < page_size else (base_page - 1, 0)
    first = grown if seen else last["page_number"] + 1 if last else base_page
    while True:
        load, after = uuid.uuid4().hex, first + tasks * pages_per_task
        rows = spark.range(first, after, 1, tasks).mapInArrow(_fetch_blocks(url, fetch, grown, seen, load), _PAGES)
        earlier = stored.parts("pages")
        stored.replace("pages", rows, F.col("block"), [])
        blocks = {block: int(block.split("-")[0]) for block in stored.parts("pages") - earlier}
        end = min((page for block, page in blocks.items() if block.endswith(_END)), default=None)
        if end is not None:
            stored.drop("pages", [block for block, page in blocks.items() if page >= end])
        if stored.parts("pages") != earlier:
            stored = stored.commit(load)
        if end is not None:
            return stored
        first, tasks = after, min(2 * tasks, MAX_TASKS)


def load_new_rides(spark: SparkSession, url: str, root: str, **options) -> DataFrame:
    """Fetch what is new at ``url``, append its rides to the table ``rides`` under ``root`` and
    return them. Takes the options of :func:`land_new_pages`. Rides of pages that an earlier
    run stored, but had no time to load, are loaded now."""
    stored = land_new_pages(spark, url, root, **options)
    blocks = stored.parts("pages") - stored.parts("rides")
    if not blocks:
        return ride_records(spark.createDataFrame([], _PAGES))
    stored.replace("rides", ride_records(stored.read("pages", blocks), keep=["block"]), F.col("block"), [])
    return stored.commit(uuid.uuid4().hex).read("rides", blocks).drop("block")


def read_rides(spark: SparkSession, root: str) -> DataFrame:
    """All rides that :func:`load_new_rides` has loaded under ``root``."""
    rides = Version(spark, root).read("rides")
    return rides.drop("block") if rides else ride_records(spark.createDataFrame([], _PAGES))
