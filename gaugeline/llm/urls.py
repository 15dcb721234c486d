"""URL allowlist and blocklist filtering using a broadcast trie of reversed host labels and path segments.

A lookup follows one edge per label and segment, regardless of the number of rules. Pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.columns import lower_ascii, or_empty, pack_row
from gaugeline.session import distribute_package

ALLOW, BLOCK = "allow", "block"

# Allows about two million rules of typical length, or a trie of a few hundred megabytes.
MAX_RULE_CHARS = 50_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True, slots=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if not self.host or self.host.encode() != self.host.encode().lower():
            raise ValueError(f"A rule needs a host in lower case, not {self.host!r}")

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class RuleTrie:
    """A trie of rules keyed by reversed host labels, followed by path segments.

    Nodes are integer IDs, and edges are keyed by parent node and label or segment. Path segments end in ``/``, so
    they cannot collide with host labels. The text after a rule's last slash is matched as a segment prefix, so it
    is stored in the ``rules`` key instead of as an edge.
    """

    edges: dict[tuple[int, str], int] = field(default_factory=dict)
    rules: dict[tuple[int, str], UrlRule] = field(default_factory=dict)
    stub_lengths: set[int] = field(default_factory=set)

    @classmethod
    def of(cls, rules: Iterable[UrlRule], max_chars: int = MAX_RULE_CHARS) -> RuleTrie:
        """Build a trie. Raise ``ValueError`` if the total rule length exceeds ``max_chars``, the broadcast limit."""
        trie, total_chars = cls(), 0
        for rule in rules:
            total_chars += len(str(rule))
            if total_chars > max_chars:
                raise ValueError(f"The rules hold more than {max_chars} characters")
            trie.add(rule)
        return trie

    def add(self, rule: UrlRule) -> None:
        *segments, prefix = rule.path.split("/")
        node = 0
        for part in (
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = self.edges.setdefault((node, part), len(self.edges) + 1)
        self.rules[node, prefix] = max(
            rule, self.rules.get((node, prefix), rule), key=lambda r: r.precedence
        )
        self.stub_lengths.add(len(prefix))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        return max(
            self._matches(host, path.split("/")),
            key=lambda rule: rule.precedence,
            default=None,
        )

    def _matches(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        node = 0
        for label in reversed(host.split(".")):
            node = self.edges.get((node, label))
            if node is None:
                return
            yield from self._path_matches(node, segments)

    def _path_matches(self, node: int, segments: list[str]) -> Iterator[UrlRule]:
        for segment in segments:
            yield from filter(
                None,
                (
                    self.rules.get((node, segment[:length]))
                    for length in self.stub_lengths
                ),
            )
            node = self.edges.get((node, f"{segment}/"))
            if node is None:
                return


def _with_verdicts(
    pages: DataFrame, passthrough_col: Column, rules: Iterable[UrlRule], default: str
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict is {ALLOW!r} or {BLOCK!r}, not {default!r}"
        )
    distribute_package(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(RuleTrie.of(rules))

    @F.arrow_udf("rule string, verdict string")
    def classify_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matched_rules = list(
            map(
                broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
            )
        )
        rule_names = pa.array(
            [rule and str(rule) for rule in matched_rules], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matched_rules], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    host, path = (
        F.regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        passthrough_col, lower_ascii(host).alias("host"), path.alias("path")
    )
    return parsed_urls.withColumn("judged", classify_udf("host", "path")).select(
        *parsed_urls.columns, "judged.*"
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and includes
    any port or username. The path ends at a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate rows are kept and get the same
    verdict. If several rules match, :attr:`UrlRule.precedence` determines which applies.
    """
    return _with_verdicts(pages, F.col("page_id"), rules, default)


def filter_allowed_pages(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, unchanged."""
    return (
        _with_verdicts(pages, pack_row(), rules, default)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )
