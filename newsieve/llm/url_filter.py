"""URL allowlists and blocklists, implemented as a broadcast trie of reversed host labels followed by path segments.

Each URL needs a single trie traversal regardless of the number of rules, and the pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from newsieve.llm.columns import lower_ascii, sanitize_utf8, apply_kernel

ALLOW, BLOCK = "allow", "block"
# These limits bound the broadcast size: each rule adds a few nodes and at most 2 KB of text.
MAX_RULES, MAX_RULE_LENGTH = 1_000_000, 2048

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Host labels cannot contain a slash, so it is a safe label for the edge from a host to its path subtrie.
_PATH_EDGE_LABEL = "/"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. An empty path matches any path."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        is_valid_host = (
            self.host
            and not set(self.host) & set("/?#")
            and self.host == self.host.lower()
        )
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not is_valid_host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"expected allow or block, a lower-case host and a path from the root, not {self!r}"
            )
        if len(str(self)) > MAX_RULE_LENGTH:
            raise ValueError(f"a rule may have {MAX_RULE_LENGTH} characters")

    def __str__(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return the priority sort key: longest rule first, with ties broken by longer host, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """Trie with integer node IDs. Each rule is stored at its last complete path segment, keyed by the path remainder."""

    def __init__(self, rules: Iterable[UrlRule]):
        rule_list = list(islice(rules, MAX_RULES + 1))
        if len(rule_list) > MAX_RULES:
            raise ValueError(
                f"a trie of more than {MAX_RULES} rules is too large to broadcast"
            )
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[int, dict[int, dict[str, UrlRule]]] = {}
        for rule in sorted(rule_list, key=UrlRule.precedence):
            *segments, remainder = rule.path.split("/")
            node = 0
            for edge in (*reversed(rule.host.split(".")), _PATH_EDGE_LABEL, *segments):
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._rules.setdefault(node, {}).setdefault(len(remainder), {})[
                remainder
            ] = rule

    def _fitting(self, host: str, path: str) -> Iterator[UrlRule]:
        host_node = 0
        for label in reversed(host.split(".")):
            if (host_node := self._children.get((host_node, label))) is None:
                return
            path_node = self._children.get((host_node, _PATH_EDGE_LABEL))
            for segment in path.split("/"):
                if path_node is None:
                    break
                for length, rules_by_remainder in self._rules.get(
                    path_node, {}
                ).items():
                    if rule := rules_by_remainder.get(segment[:length]):
                        yield rule
                path_node = self._children.get((path_node, segment))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        return max(self._fitting(host, path), key=UrlRule.precedence, default=None)


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` or null, and its ``verdict`` or the default.

    The host extends from the first ``://`` to the next slash, ``?``, ``#`` or the end of the URL, includes any port or
    user name, and is ASCII-lowercased. The path extends from there to ``?``, ``#`` or the end. If the URL is null or
    has no ``://``, both are empty and no rule matches. Rows are classified independently, regardless of URL length or
    duplicates. Existing columns with the same names are overwritten. Empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")

    def classify_batch(
        trie: RuleTrie, hosts: pa.Array, paths: pa.Array
    ) -> dict[str, list]:
        matched_rules = list(
            map(trie.longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        return {
            "rule": [rule and str(rule) for rule in matched_rules],
            "verdict": [rule.verdict if rule else default for rule in matched_rules],
        }

    host, path = (
        regexp_extract(sanitize_utf8("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    output_schema = "rule string, verdict string"
    return apply_kernel(
        parsed,
        classify_batch,
        RuleTrie(rules),
        col("host"),
        col("path"),
        returns=output_schema,
    )
