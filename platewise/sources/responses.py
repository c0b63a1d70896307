"""Recorded responses of the paged endpoints: which pages a pull reads, and the objects on them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key

RESPONSES = "response_id long, pull_id string, endpoint string, page_offset long, status int, body string"
OBJECTS = "array<struct<object_id:string,object_value:string>>"
PAGES = f"response_id long, endpoint string, pull_id string, page_offset long, objects {OBJECTS}"
# The member that names an object of each endpoint.
OBJECT_IDS = {"couriers": "_id", "deliveries": "delivery_id"}


_SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are only passed over, so their size and digits don't matter.
_VALUES = json.JSONDecoder(parse_int=lambda digits: None, parse_float=lambda digits: None, parse_constant=_refuse)


def array_items(body: str) -> list[tuple[object, str]] | None:
    """Each item of a complete JSON array with its own text, unchanged; None if ``body`` is anything else.

    Numbers are None among the items. An array nested too deeply to read counts as incomplete.
    """

    def skip(place: int) -> int:
        return _SPACE.match(body, place).end()

    place = skip(0)
    if not body.startswith("[", place):
        return None
    place = skip(place + 1)
    items: list[tuple[object, str]] = []
    while items or not body.startswith("]", place):
        try:
            item, end = _VALUES.raw_decode(body, place)
        except (ValueError, RecursionError):
            return None
        items.append((item, body[place:end]))
        place = skip(end)
        if body.startswith("]", place):
            break
        if not body.startswith(",", place):
            return None
        place = skip(place + 1)
    return items if skip(place + 1) == len(body) else None


def _named(item: object, member: str | None) -> str | None:
    """The text by which ``member`` names an object. Half of a surrogate pair, which has no UTF-8 form, stays escaped."""
    name = item.get(member) if isinstance(item, dict) else None
    return name.encode("utf-8", "backslashreplace").decode() if isinstance(name, str) else None


def _objects(endpoint: str | None, body: str) -> list[tuple[str | None, str]] | None:
    """The id and text of each item of a page; None if the page is not a complete JSON array."""
    page, member = array_items(body), OBJECT_IDS.get(endpoint)
    return None if page is None else [(_named(item, member), text) for item, text in page]


def good_pages(responses: DataFrame) -> DataFrame:
    """response_id, endpoint, pull_id, page_offset, objects: the responses whose body is a complete JSON array.

    ``objects`` holds every item of the page with its own text; its id is null unless the item is an object named by a string.
    """
    answered = responses.where("status = 200 and body is not null")
    # A function of single rows, since Arrow batches of whole pages would take memory by their number. Were it
    # deterministic, Spark would read each page once to filter it and once more for its objects.
    objects = F.udf(_objects, OBJECTS, useArrow=False).asNondeterministic()
    pages = answered.select("response_id", "endpoint", "pull_id", "page_offset", objects("endpoint", "body").alias("objects"))
    return pages.where("objects is not null")


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pages met by going from offset to offset; the pages of a pull come in order, so only one offset is remembered."""
    pull, expected = None, 0
    for batch in batches:
        read = []
        for row in batch.itertuples(index=False):
            if (row.endpoint, row.pull_id) != pull:
                pull, expected = (row.endpoint, row.pull_id), 0
            read.append(row.page_offset == expected)
            if read[-1]:
                expected = row.page_offset + row.received if row.received else -1
        yield batch.loc[read, ["response_id"]]


def pages_followed(pages: DataFrame) -> DataFrame:
    """The good ``pages`` a pull reads: from offset 0 on by the number of objects received, until a page is empty or missing.

    A request asked again at the same offset counts with its last good response.
    """
    sizes = pages.select("endpoint", "pull_id", "page_offset", "response_id", F.size("objects").cast("long").alias("received"))
    steps = latest_per_key(sizes, ["endpoint", "pull_id", "page_offset"], ["response_id"])
    chains = steps.repartition("endpoint", "pull_id").sortWithinPartitions("endpoint", "pull_id", "page_offset")
    return pages.join(chains.mapInPandas(_follow, "response_id long"), "response_id", "left_semi")


def pages_read(responses: DataFrame) -> DataFrame:
    """The pages that the pulls of the given ``responses`` read."""
    # Each page is parsed once; only its length goes along the chain.
    return pages_followed(good_pages(responses).checkpoint(eager=True))


def latest_objects(responses: DataFrame) -> DataFrame:
    """endpoint, object_id, response_id, object_value: each object as its last response gave it, in that response's own text."""
    objects = pages_read(responses).select("endpoint", "response_id", F.posexplode("objects").alias("position", "object"))
    rows = objects.select("endpoint", "object.object_id", "response_id", "position", "object.object_value").where("object_id is not null")
    return latest_per_key(rows, ["endpoint", "object_id"], ["response_id", "position"]).drop("position")
