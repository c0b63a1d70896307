"""Paged REST endpoints (couriers, deliveries, restaurants) as a Spark data source.

Each input partition is one slice of the endpoint (for example one restaurant, or one
delivery-time range) and pages through it on an executor until an empty page, so no response
passes through the driver. The offset moves by the objects received, since a server may send
fewer than asked for long before the end. How a page is fetched is
pluggable: the ``fetcher`` option names a function ``fetch(endpoint, params, options) ->
list[dict]`` as ``module:function``; the default calls the HTTP endpoint.

    register(spark)
    couriers = (spark.read.format("paged_endpoint")
                .option("endpoint", "couriers").option("base_url", url)
                .option("headers", json.dumps(auth_headers))
                .option("sort_field", "_id").option("limit", 50)
                .schema("_id string, name string").load())

Filters can be answered by the server. The ``pushed`` option maps a column to the request parameter that selects its
value, or, for a ``timestamp_ntz`` column, to those that begin (inclusive) and end (exclusive) a range:

    .option("pushed", json.dumps({"restaurant_id": "restaurant_id", "delivery_ts": ["from_date", "to_date"]}))

A ``where`` on these columns then shortens the answers; Spark still checks every row. This needs
``spark.sql.python.filterPushdown.enabled``. A column that the answers lack takes the value of the request parameter of that name.

A collection that only grows at its end, such as one sorted by ids that rise, can be read as a stream: ``readStream`` with
the same options gives each object once, and a restarted query goes on after the last object read.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Iterable, Iterator
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

DEFAULT_PAGE = 50
PAGES_PER_TASK = 20
_TIME = "%Y-%m-%d %H:%M:%S"


def http_fetch(endpoint: str, params: dict, options: dict) -> list[dict]:
    """GET ``{base_url}/{endpoint}?params`` with the configured headers; a JSON array back."""
    import urllib.parse
    import urllib.request

    url = f"{options['base_url'].rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
    headers = json.loads(options.get("headers", "{}"))
    request = urllib.request.Request(url, headers=headers)
    timeout = float(options.get("timeout", "60"))
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _convert(value, data_type: T.DataType):
    """A JSON value as the declared Spark type (text times, decimals kept exact)."""
    if value is None:
        return None
    if isinstance(data_type, T.StringType):
        return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return int(value)
    if isinstance(data_type, T.DoubleType):
        return float(value)
    if isinstance(data_type, T.DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return value


class EndpointSlice(InputPartition):
    """Fixed query parameters of one slice of the endpoint."""

    def __init__(self, params: dict):
        self.params = params


class PagedEndpointReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = dict(options)
        self.schema = schema

    def partitions(self) -> list[EndpointSlice]:
        return [EndpointSlice(params) for params in json.loads(self.options.get("slices", "[{}]"))]

    def page(self, params: dict, limit: int, offset: int) -> list[dict]:
        fetch = _resolve(self.options.get("fetcher", "platewise.sources.rest:http_fetch"))
        sort = {}
        if "sort_field" in self.options:
            sort = {"sort_field": self.options["sort_field"], "sort_direction": self.options.get("sort_direction", "asc")}
        return fetch(self.options["endpoint"], {**params, **sort, "limit": limit, "offset": offset}, self.options)

    def rows(self, params: dict, offset: int = 0, end: int | None = None) -> Iterator[tuple]:
        """The objects from ``offset`` on, up to ``end`` or to the first empty page."""
        limit = int(self.options.get("limit", DEFAULT_PAGE))
        while end is None or offset < end:
            page = self.page(params, limit if end is None else min(limit, end - offset), offset)
            for item in page:
                yield tuple(_convert(item.get(f.name, params.get(f.name)), f.dataType) for f in self.schema.fields)
            if not page:
                return
            offset += len(page)

    def read(self, partition: EndpointSlice) -> Iterator[tuple]:
        return self.rows(partition.params)


class FilteringEndpointReader(PagedEndpointReader):
    """A reader that passes filters on to the server. Spark accepts it only while filter pushdown is enabled."""

    def __init__(self, options: dict, schema: T.StructType):
        super().__init__(options, schema)
        self.equal: dict[str, str] = {}
        self.ranges: dict[str, tuple[str, str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Turn filters into request parameters. All are returned, as the server compares whole seconds only."""
        pushed = json.loads(self.options.get("pushed", "{}"))
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            parameter = pushed.get(column)
            if isinstance(parameter, str) and isinstance(f, EqualTo) and isinstance(f.value, str):
                self.equal[parameter] = f.value
            elif isinstance(parameter, list) and isinstance(moment := getattr(f, "value", None), dt.datetime) and moment.tzinfo is None:
                self._narrow(*parameter, f)
            yield f

    def _narrow(self, begin: str, end: str, f: Filter) -> None:
        second = f.value.replace(microsecond=0)
        if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
            self.ranges[begin] = ("from", max(second.strftime(_TIME), self.ranges.get(begin, ("", ""))[1]))
        if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
            whole = isinstance(f, LessThan) and f.value.microsecond == 0
            after = (second if whole else second + dt.timedelta(seconds=1)).strftime(_TIME)
            self.ranges[end] = ("to", min(after, self.ranges.get(end, ("", after))[1]))

    def partitions(self) -> list[EndpointSlice]:
        """The slices that the pushed filters leave, each narrowed to them."""
        kept = []
        for part in super().partitions():
            if any(str(part.params.get(name, value)) != value for name, value in self.equal.items()):
                continue
            narrowed = {**part.params, **self.equal}
            for name, (side, value) in self.ranges.items():
                narrowed[name] = (max if side == "from" else min)(value, part.params.get(name, value))
            kept.append(EndpointSlice(narrowed))
        return kept


class EndpointRange(InputPartition):
    """The objects of a collection from one place up to another."""

    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


class GrowingEndpointReader(DataSourceStreamReader):
    """Streams a collection that grows at its end. The offset is the number of objects read.

    How many there are is found by a few requests for single objects; the pages themselves are read on executors.
    """

    def __init__(self, options: dict, schema: T.StructType):
        if "slices" in options:
            raise ValueError("a stream reads a whole collection, not slices of it")
        self.pages = PagedEndpointReader(options, schema)
        self.known = 0

    def initialOffset(self) -> dict:
        return {"objects": 0}

    def latestOffset(self) -> dict:
        """Step past the end in growing strides, then halve the gap."""
        low, stride = self.known, 1
        while self.pages.page({}, 1, low + stride - 1):
            low, stride = low + stride, stride * 2
        high = low + stride - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.pages.page({}, 1, middle) else (low, middle)
        self.known = low
        return {"objects": low}

    def partitions(self, start: dict, end: dict) -> list[EndpointRange]:
        step = PAGES_PER_TASK * int(self.pages.options.get("limit", DEFAULT_PAGE))
        return [EndpointRange(at, min(at + step, end["objects"])) for at in range(start["objects"], end["objects"], step)]

    def read(self, partition: EndpointRange) -> Iterator[tuple]:
        """An object missing by now ends the read with an error, since Spark would count it as read."""
        found = partition.start
        for row in self.pages.rows({}, partition.start, partition.end):
            found += 1
            yield row
        if found < partition.end:
            raise RuntimeError(f"the collection has shrunk: object {found} of {partition.end} is missing")


class PagedEndpoint(DataSource):
    """``spark.read.format("paged_endpoint")``: every page of a REST collection."""

    @classmethod
    def name(cls) -> str:
        return "paged_endpoint"

    def schema(self) -> str:
        return self.options.get("schema", "_id string, name string")

    def reader(self, schema: T.StructType) -> PagedEndpointReader:
        return (FilteringEndpointReader if "pushed" in self.options else PagedEndpointReader)(self.options, schema)

    def streamReader(self, schema: T.StructType) -> GrowingEndpointReader:
        return GrowingEndpointReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedEndpoint)


def delivery_slices(
    restaurant_ids: list[str], start: dt.datetime, end: dt.datetime, step: dt.timedelta, bounds: tuple[str, str] = ("from_date", "to_date")
) -> str:
    """Slices for the deliveries endpoint: each restaurant and half-open time range, whose two
    query parameters ``bounds`` names."""
    out = []
    for rid in restaurant_ids:
        t = start
        while t < end:
            nxt = min(t + step, end)
            out.append({"restaurant_id": rid, bounds[0]: t.strftime(_TIME), bounds[1]: nxt.strftime(_TIME)})
            t = nxt
    return json.dumps(out)
