"""Judge URLs by pattern rules that are indexed by their rarest literal token.

Every rule names the whole tokens (runs of letters and digits) that any URL it matches must
hold. Token frequencies are counted over all URLs, and each rule is filed under its rarest
token. A URL's own tokens then fetch its few candidate rules, and only those run their
regular expressions, so the cost hardly grows with the number of rules.
"""

from __future__ import annotations

import csv
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.texts import add_columns, texts_of

_TOKEN = re.compile(rb"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path match ``pattern``; the largest ``weight`` wins.

    ``tokens`` are lower-case whole tokens that every match holds. A rule without tokens is
    tried on every URL.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with its subdomains and a path prefix; longer rules weigh more."""
    closed = path[: len(path) - len(re.search("[A-Za-z0-9]*$", path)[0])]  # the last token may go on
    tokens = tuple(re.findall("[a-z0-9]+", f"{host}{closed}".lower()))
    return UrlRule(host + path, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tokens, len(host + path))


def read_pattern_rules(path: str | None = None) -> tuple[UrlRule, ...]:
    """Rules from a CSV file with the columns name, verdict, tokens (separated by spaces) and pattern.

    Other columns, such as an example, are for readers. Without a path, the library's own list of
    mass-produced, unsafe and contentless pages is read. A rule without tokens raises, as it would
    run on every URL.
    """
    with open(path or os.path.join(os.path.dirname(__file__), "url_rules.csv"), encoding="utf-8", newline="") as file:
        rules = tuple(UrlRule(r["name"], r["verdict"], r["pattern"], tuple(r["tokens"].split())) for r in csv.DictReader(file))
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no token to be found by")
    return rules


def split_url(url: bytes | None) -> tuple[bytes, bytes]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, scheme, rest = (url or b"").partition(b"://")
    rest = re.split(rb"[?#]", rest, maxsplit=1)[0] if scheme else b""
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


class RuleIndex:
    """Rules by their rarest token, with their compiled patterns."""

    def __init__(self, rules: Iterable[UrlRule], frequency: dict[str, int]):
        self.by_token: dict[bytes, list] = {}
        for rule in rules:
            token = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default="")
            self.by_token.setdefault(token.encode(), []).append((re.compile(rule.pattern.encode()), rule))

    def judge(self, host: bytes, path: bytes) -> UrlRule | None:
        """The heaviest rule that matches; of equal ones, a block before an allow, then by name."""
        address = host + path
        tokens = {b"", *_TOKEN.findall(address.lower())}
        found = [rule for t in tokens for pattern, rule in self.by_token.get(t, ()) if pattern.search(address)]
        return min(found, key=lambda r: (-r.weight, r.verdict != "block", r.name), default=None)


def token_frequency(urls: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs: as many rows as the rules have tokens at most."""
    wanted = sorted({t for r in rules for t in r.tokens})
    address = F.regexp_replace(F.lower("url"), r"[?#].*", "")
    tokens = urls.select(F.explode(F.array_distinct(F.split(address, "[^a-z0-9]+"))).alias("token"))
    return {r["token"]: r["count"] for r in tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each ``url``, the name of its ``rule``, and ``verdict``.

    A URL that no rule matches is allowed and has a null rule. A null URL, or one without
    ``://``, has an empty host and path. Columns of these names are replaced.
    """
    rules = tuple(rules)
    index = (rules, token_frequency(pages, rules))

    def start():
        judge = RuleIndex(*index).judge

        def compute(batch: pa.RecordBatch) -> list:
            parts = [split_url(u) for u in texts_of(batch, "url")]
            found = [judge(*p) for p in parts]
            names, verdicts = [r and r.name for r in found], [r.verdict if r else "allow" for r in found]
            return [*(pa.array(x, pa.binary()) for x in ([p[0] for p in parts], [p[1] for p in parts])), names, verdicts]

        return compute

    return add_columns(pages, [T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")], start)
