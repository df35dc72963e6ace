"""URL filters: many allow and block rules, of which each URL tries only a few.

A rule is a host, which covers its subdomains, and a path prefix, written `host/path`; `*` in
the path stands for any characters. Each rule is filed under one literal token that every
matching URL must contain, namely its token that the fewest URLs hold. A URL looks up the rules
filed under its own tokens and runs only their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import spare_name

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile(r"[0-9A-Za-z]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is `host/path`, for example `example.com/en/`; `verdict` is allow or block."""

    pattern: str
    verdict: str

    def regex(self) -> str:
        """Matches host and path of a URL, written in a row; the host is in lower case."""
        host, slash, path = self.pattern.partition("/")
        wild = ".*".join(re.escape(part) for part in path.split("*"))
        return rf"(?s)(?:[^/]*\.)?{re.escape(host.translate(str.maketrans(_UPPER, _LOWER)))}" + (f"/{wild}" if slash else r"(?:/|\Z)")

    def tokens(self) -> set[str]:
        """Whole tokens of every URL that the rule matches."""
        host, slash, path = self.pattern.partition("/")
        text = host.translate(str.maketrans(_UPPER, _LOWER)) + slash + path
        # A run that ends the pattern or touches a wildcard may be part of a longer token.
        return {
            m.group()
            for m in _TOKEN.finditer(text)
            if (m.end() < len(text) and text[m.end()] != "*" or not slash) and (not m.start() or text[m.start() - 1] != "*")
        }


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_frequencies(urls: DataFrame, url: str, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of `tokens` occurs. The result is as small as the list of rules."""
    text = F.concat_ws("/", url_host(F.col(url)), url_path(F.col(url)))
    found = F.array_intersect(F.split(text, "[^0-9A-Za-z]+"), F.array(*[F.lit(t) for t in sorted(tokens)]))
    rows = urls.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


class RuleIndex:
    """Rules filed by rarest token. Rules without a sure token are tried on every URL."""

    def __init__(self, rules: Sequence[UrlRule], frequencies: dict[str, int]):
        self.by_token: dict[str, list[int]] = defaultdict(list)
        self.always: list[int] = []
        # The longest pattern wins; of equal ones the blocking, then the first in text order.
        self.rules = sorted(set(rules), key=lambda r: (-len(r.pattern), r.verdict != BLOCK, r.pattern))
        for number, rule in enumerate(self.rules):
            tokens = sorted(rule.tokens(), key=lambda t: (frequencies.get(t, 0), t))
            (self.by_token[tokens[0]] if tokens else self.always).append(number)

    def matcher(self):
        """A function from host and path to the winning rule's number, or None."""
        compiled = [re.compile(r.regex()) for r in self.rules]

        def match(host: str, path: str) -> int | None:
            candidates = set(self.always)
            for token in set(_TOKEN.findall(host)) | set(_TOKEN.findall(path)):
                candidates.update(self.by_token.get(token, ()))
            return next((n for n in sorted(candidates) if compiled[n].match(host + path)), None)

        return match


def filter_urls(urls: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """All rows with `host`, `path`, `rule` and `verdict` added (replacing columns so named).

    `rule` is the pattern of the longest matching rule, or null, and then the verdict is
    `default`. A null URL and one without `://` have an empty host and path and match no rule.
    Repeated rows each keep their own verdict. The rules are a list that the caller holds in
    memory, so they travel with the task; the URLs are read where they lie, without a shuffle.
    """
    tokens = set().union(*(r.tokens() for r in rules)) if rules else set()
    index = RuleIndex(rules, token_frequencies(urls, url, tokens) if tokens else {})

    @F.arrow_udf("int")
    def winning_rule(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        match = index.matcher()
        for hosts, paths in parts:
            yield pa.array([match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.int32())

    number = spare_name(urls, "_rule_number")
    at = F.col(number)
    patterns = F.array(*[F.lit(r.pattern) for r in index.rules], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in index.rules], F.lit(default))
    last = F.lit(len(index.rules))
    return (
        urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumn(number, F.coalesce(winning_rule("host", "path"), last))
        .withColumns({"rule": F.get(patterns, at), "verdict": F.get(verdicts, at)})
        .drop(number)
    )
