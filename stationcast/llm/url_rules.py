"""Allow and block rules for URLs, applied by a sort-merge sweep over host intervals.

A host is written backwards (``www.example.com`` becomes ``com.example.www.``),
so a rule for a host and all its subdomains is one interval of the sorted keys,
and intervals are either nested or apart.  Spark sorts the URLs of every
partition by that key; one pass then merges them with the sorted rules and
keeps the rules whose interval is open on a stack.  There is no shuffle, so a
host with a third of all pages costs no more than any other rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Every task holds the rules in memory; a longer list is refused.
MAX_RULES = 1_000_000


class UrlRule(NamedTuple):
    """``verdict`` for pages below ``path`` on ``host`` and its subdomains."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split(".")))


class OpenRules:
    """The rules of the hosts that enclose the current position of an ascending sweep."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        keyed = sorted(((reversed_host(r.host), r) for r in rules), key=lambda x: x[0])
        self.waiting = [(key, {r.path: r for _, r in group}) for key, group in groupby(keyed, key=lambda x: x[0])]
        self.next = 0
        self.stack: list[tuple[str, dict[str, UrlRule]]] = []

    def advance(self, key: str) -> None:
        """Open the intervals that begin at or before ``key`` and close those that end before it."""
        while self.next < len(self.waiting) and self.waiting[self.next][0] <= key:
            start = self.waiting[self.next][0]
            while self.stack and not start.startswith(self.stack[-1][0]):
                self.stack.pop()
            self.stack.append(self.waiting[self.next])
            self.next += 1
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def longest(self, path: str) -> UrlRule | None:
        """The longest open rule (host and path together; a tie goes to the longer host) that fits ``path``."""
        best = None
        for _, by_path in reversed(self.stack):
            for prefix in sorted(by_path, key=len, reverse=True):
                if path.startswith(prefix):
                    rule = by_path[prefix]
                    if best is None or len(rule.host + rule.path) > len(best.host + best.path):
                        best = rule
                    break
        return best


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per input row: the key, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    The longest fitting rule wins; without one ``rule`` is null and the verdict
    is ``default``.  A null URL, or one without ``://``, has an empty host and
    path, which no rule fits.  Repeated rows are judged alike; an empty table
    gives an empty result; other columns are ignored.  Of two rules with the
    same host and path the later one counts.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in a task")
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    keyed = parts.withColumn("host_key", F.concat(F.array_join(labels, "."), F.lit(".")))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rules = OpenRules(rules)
        for rows in batches:
            found = []
            for host_key, path in zip(rows["host_key"], rows["path"], strict=True):
                open_rules.advance(host_key)
                found.append(open_rules.longest(path))
            rows["rule"] = [r and r.host + r.path for r in found]
            rows["verdict"] = [r.verdict if r else default for r in found]
            yield rows.drop(columns="host_key")

    schema = parts.schema.add("rule", "string").add("verdict", "string")
    return keyed.sortWithinPartitions("host_key").mapInPandas(sweep, schema)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    return judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES)
