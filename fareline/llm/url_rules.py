"""URL filters: many pattern rules, few of them tried on each URL.

Every rule is a regular expression over ``host + path``. Running all of them on
every URL costs rules x URLs, so each rule is filed under one literal token it
requires, the one that the fewest URLs contain. The tokens of a URL fetch its
candidate rules, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[0-9A-Za-z]+")
_AFTER_SCHEME = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class UrlRule(NamedTuple):
    """``host`` covers itself and its subdomains, ``path`` every path that
    starts with it; ``*`` in a path stands for any characters."""

    host: str
    path: str
    action: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def expression(self) -> re.Pattern:
        path = ".*".join(map(re.escape, self.path.split("*")))
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}(?=/|\Z){path}", re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every matching URL has: those that end inside the rule,
        since a token at its end or beside ``*`` may go on in the URL."""
        found = {m[0] for m in _TOKEN.finditer(self.host)}
        for m in _TOKEN.finditer(self.path):
            if m.end() < len(self.path) and "*" not in (self.path[m.start() - 1], self.path[m.end()]):
                found.add(m[0])
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    found = _AFTER_SCHEME.search(url or "")
    return (found[1].translate(_TO_LOWER), found[2]) if found else ("", "")


def _token_counts(pages: DataFrame, url: str, wanted: frozenset[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = defaultdict(int)
        for batch in batches:
            for value in batch[url]:
                for token in wanted.intersection(_TOKEN.findall("".join(split_url(value)))):
                    counts[token] += 1
        if counts:
            yield pd.DataFrame({"token": list(counts), "n": list(counts.values())})

    found = pages.select(url).mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in found.collect()}  # no more rows than the rules have tokens


class RuleIndex:
    """Rules filed under the rarest token each requires."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = defaultdict(list)
        self.always: list[tuple[re.Pattern, UrlRule]] = []
        for rule in rules:
            tokens = rule.tokens()
            home = self.by_token[min(tokens, key=lambda t: (counts.get(t, 0), t))] if tokens else self.always
            home.append((rule.expression(), rule))

    def match(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones the first by text."""
        subject = host + path
        fits = [rule for pattern, rule in self.always if pattern.match(subject)]
        for token in set(_TOKEN.findall(subject)):
            fits += [rule for pattern, rule in self.by_token.get(token, ()) if pattern.match(subject)]
        return min(fits, key=lambda r: (-len(r.text), r.text, r.action), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: ``key``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule decides; ``rule`` is its host and path. URLs that no
    rule fits, among them NULL and those without ``://``, get a NULL rule and the
    ``default`` verdict. Repeated rows are judged alike, other columns are ignored.
    """
    wanted = frozenset(t for rule in rules for t in rule.tokens())
    index = RuleIndex(rules, _token_counts(pages, url, wanted) if len(rules) > 1 else {})

    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            rows = []
            for value in batch:
                host, path = split_url(value)
                rule = index.match(host, path)
                rows.append((host, path, rule and rule.text, rule.action if rule else default))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    judged = F.pandas_udf(judge, "host string, path string, rule string, verdict string")
    return pages.select(F.col(key), judged(F.col(url)).alias("judged")).select(key, "judged.*")
