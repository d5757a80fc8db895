"""Spark data sources that fetch a paged feed endpoint in parallel.

The endpoint takes a JSON request ``{appid, pagenumber, pagesize, filter}``
and answers with one page: ``{appid, pagenumber, pagesize, totalrecordcount,
status, row: [{field: [{name, value}, ...]}, ...]}``. The total arrives as
text. A value is a JSON string or a JSON integer.

Planning fetches page 1 on the driver, only for its total, and hands
executors ranges of ``pagesPerTask`` pages (default 20) out of
``max(1, ceil(total / pagesize))``. How many run at once, and so the load on the
endpoint, follows from the cores given to the job. A request that fails with a
connection error, 429 or a server error is repeated up to ``retries`` times
(default 5), waiting twice as long each time.

``paged_feed`` gives one row for each page with its envelope and records, in the landing
layout of ``recordweave.streaming.landing``, so the result can be written
to the landing folder as it is. ``feed_records`` gives one row for each record, with the
fields named in its schema as columns; a ``where`` on them reaches the request.

Options: ``url``, ``appid``, ``pageSize`` (default 5000), ``batchId`` (names the run; required for pages),
``filterField``/``filterOperand``/``filterValue`` (one source-side
predicate), and ``authEnv``: the name of an
environment variable on the executors holding ``user:password`` for Basic
auth, so credentials never appear in plans.
"""

from __future__ import annotations

import base64
import json
import math
import hashlib
import os
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StringType, StructField, StructType

PAGE_SCHEMA = (
    "page_id BIGINT, batch_id BIGINT, appid STRING, pagenumber STRING, pagesize STRING, "
    "totalrecordcount STRING, status STRING, landed_at TIMESTAMP_NTZ, "
    "records ARRAY<STRUCT<pos: INT, field: ARRAY<STRUCT<name: STRING, value: STRING, number: BIGINT>>>>"
)


def _normalized(options) -> dict:
    """Options by lower-case key; Spark passes data source options case-insensitively."""
    return {str(k).lower(): v for k, v in dict(options).items()}


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def request_body(options: dict, page: int) -> dict:
    body = {"appid": options["appid"], "pagenumber": page, "pagesize": int(options.get("pagesize", 5000))}
    if options.get("filterfield"):
        body["filter"] = {
            "query": [
                {
                    "fieldname": options["filterfield"],
                    "operand": options.get("filteroperand", "="),
                    "fieldvalue": options.get("filtervalue", ""),
                }
            ]
        }
    return body


def fetch_page(options: dict, page: int) -> dict:
    """One page's parsed JSON."""
    url = options["url"]
    data = json.dumps(request_body(options, page)).encode("utf-8")
    req = urllib.request.Request(url, data=data, headers={"Content-Type": "application/json"}, method="POST")
    secret = os.environ.get(options.get("authenv", ""), "")
    if secret:
        req.add_header("Authorization", "Basic " + base64.b64encode(secret.encode("utf-8")).decode("ascii"))
    timeout = float(options.get("timeoutseconds", 60))
    for attempt in range(int(options.get("retries", 5)) + 1):
        if attempt:
            time.sleep(min(60, 2 ** (attempt - 1)))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except OSError as err:
            if isinstance(err, urllib.error.HTTPError) and err.code != 429 and err.code < 500:
                raise
            failure = err
    raise failure


def _text(value):
    return None if value is None else str(value)


def _field(entry: dict):
    value = entry.get("value")
    if isinstance(value, bool) or not isinstance(value, int):
        return (entry.get("name"), _text(value), None)
    return (entry.get("name"), None, value)


def page_id(appid: str, run: int, page: int) -> int:
    """The same id whenever this page of this run is fetched; other pages differ.

    63 bits of a hash of feed, run and page, so that no part is bounded.
    """
    name = f"{run}/{page}/{appid}".encode()
    return int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big") >> 1


def page_row(options: dict, page: int, body: dict):
    records = [
        (pos, [_field(f) for f in (row.get("field") or [])]) for pos, row in enumerate(body.get("row") or [])
    ]
    batch = int(options["batchid"])
    return (
        page_id(options["appid"], batch, page),
        batch,
        _text(body.get("appid", options["appid"])),
        _text(body.get("pagenumber", page)),
        _text(body.get("pagesize", options.get("pagesize"))),
        _text(body.get("totalrecordcount")),
        _text(body.get("status")),
        datetime.now(timezone.utc).replace(tzinfo=None),
        records,
    )


class FeedReader(DataSourceReader):
    """Splits the pages of a feed into ranges."""

    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = fetch_page(self.options, 1)
        total_text = (first.get("totalrecordcount") or "").strip()
        if not total_text.isdigit():
            raise ValueError(f"feed {self.options['appid']} announced no usable total: {total_text!r}")
        size = int(self.options.get("pagesize", 5000))
        pages = max(1, math.ceil(int(total_text) / size))
        step = int(self.options.get("pagespertask", 20))
        return [PageRange(lo, min(pages, lo + step - 1)) for lo in range(1, pages + 1, step)]

    def bodies(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            yield page, fetch_page(self.options, page)


class PagedFeedReader(FeedReader):
    def __init__(self, options: dict):
        if "batchid" not in options:
            raise ValueError("the option batchId must name the run")
        super().__init__(options)

    def read(self, partition: PageRange):
        for page, body in self.bodies(partition):
            yield page_row(self.options, page, body)


#: Predicates the endpoint understands; equality first, since it leaves the fewest records.
OPERANDS = {EqualTo: "=", GreaterThanOrEqual: ">=", GreaterThan: ">", LessThanOrEqual: "<=", LessThan: "<"}


class FeedRecordsReader(FeedReader):
    """The records of good pages; a page with any status but ``S`` fails the job."""

    def __init__(self, options: dict, columns: list[str]):
        super().__init__(options)
        self.columns = columns

    def pushFilters(self, filters):
        """Put one predicate into the request, which has room for one.

        Spark checks all of them again, so an endpoint that compares more loosely
        (without regard to case, say) does no harm.
        """
        known = [each for each in filters if type(each) in OPERANDS and isinstance(each.value, str)]
        if known and not self.options.get("filterfield"):
            first = min(known, key=lambda each: list(OPERANDS).index(type(each)))
            pushed = {"filterfield": first.attribute[0], "filteroperand": OPERANDS[type(first)], "filtervalue": first.value}
            self.options = self.options | pushed
        return filters

    def read(self, partition: PageRange):
        for page, body in self.bodies(partition):
            if body.get("status") != "S":
                raise ValueError(f"page {page} of feed {self.options['appid']} has status {body.get('status')!r}")
            for row in body.get("row") or []:
                entries = [_field(entry) for entry in row.get("field") or []]
                texts = {name: _text(number) if value is None else value for name, value, number in entries}
                yield tuple(map(texts.get, self.columns))


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")`` after ``spark.dataSource.register(PagedFeedSource)``."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedFeedReader(_normalized(self.options))


class FeedRecordsSource(DataSource):
    """``spark.read.format("feed_records").schema("PERNR STRING, ...")`` once registered."""

    @classmethod
    def name(cls):
        return "feed_records"

    def reader(self, schema):
        if any(not isinstance(field.dataType, StringType) for field in schema):
            raise ValueError("the fields of a feed are text: every column must be a STRING")
        return FeedRecordsReader(_normalized(self.options), schema.names)


def read_paged_feed(spark, url: str, appid: str, **options):
    """All pages of one feed run as a DataFrame of landed pages."""
    spark.dataSource.register(PagedFeedSource)
    reader = spark.read.format("paged_feed").option("url", url).option("appid", appid)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def read_feed_records(spark, url: str, appid: str, fields: list[str], **options):
    """One row for each record of a feed, with the text of the given fields; absent ones are NULL.

    The last field of a name counts. A comparison of a field with a text in ``where``
    is sent with the request, so that the endpoint leaves out other records. It must
    order texts as Spark does, which digits of one length guarantee. Spark lets Python
    sources see predicates only by a session setting, which this turns on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FeedRecordsSource)
    schema = StructType([StructField(name, StringType()) for name in fields])
    reader = spark.read.format("feed_records").schema(schema).option("url", url).option("appid", appid)
    return reader.options(**options).load()
