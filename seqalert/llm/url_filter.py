"""Allow and block lists for URLs, matched by a trie.

Entries are a host and the start of a path. They are kept in a trie over the
host's labels, read from the right, and then over the segments of the path, so
the cost of a look-up depends on the URL's length and not on the list's. The
trie is built once, and every task receives it as a broadcast value. Of all
entries that fit a URL, the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.llm.storage import table

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# What happens to URLs that no entry fits.
DEFAULT = "allow"
# The trie goes to every executor; a larger list is refused.
MAX_RULES = 1_000_000
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """The lower-case host and the path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [at for at in map(rest.find, "?#") if at >= 0]
    rest = rest[:min(ends, default=len(rest))]
    slash = rest.find("/")
    host, path = (rest, "") if slash < 0 else (rest[:slash], rest[slash:])
    return host.translate(LOWER), path


def _steps(host: str, path: str) -> list[tuple[str, str]]:
    """Trie keys: host labels from the right, then path segments with their slash."""
    labels = [("host", label) for label in reversed(host.split("."))]
    return labels + [("path", segment) for segment in path.split("/")[1:]]


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """A trie of ``(host, path, verdict)`` entries.

    The last path segment of an entry may be incomplete (``/en/1`` fits
    ``/en/12``), so it is kept beside the node's children, under ``starts``.
    Of equal entries the last one counts. An empty path fits every URL.
    """
    trie: dict = {}
    for number, (host, path, verdict) in enumerate(rules):
        if number >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules")
        steps, node = _steps(host, path), trie
        partial = steps.pop()[1] if path else None
        for step in steps:
            node = node.setdefault(step, {})
        node.setdefault("starts", {})[partial] = (f"{host}{path}", verdict)
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """``(entry, verdict)`` of the longest entry that fits, or None.

    A longer host wins over a longer path.
    """
    found, at_host = None, trie
    for label in reversed(host.split(".")):
        at_host = at_host.get(("host", label))
        if at_host is None:
            break
        node, segments = at_host, path.split("/")[1:]
        found = node.get("starts", {}).get(None, found)
        for segment in segments:
            starts = node.get("starts", {})
            fits = [s for s in starts if s is not None and segment.startswith(s)] if len(starts) <= len(segment) \
                else [segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts]
            if fits:
                found = starts[max(fits, key=len)]
            node = node.get(("path", segment))
            if node is None:
                break
    return found


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES,
                 default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rule`` is null where no entry fits; such URLs, null and malformed ones
    included, get the ``default`` verdict.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            rows.append((host, path, *(longest_match(trie.value, host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judge("url").alias("judged")).select("page_id", "judged.*")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return url_verdicts(table(spark, data_dir, "pages"))
