"""URL filtering with allowlist and blocklist rules on hosts and path prefixes.

Rules are indexed in two memory-mapped digest arrays (``digest_array``): one maps each host to its path prefix lengths,
and the other holds the rules. A URL's host and parent domains are looked up in the first, and only prefixes of the
resulting lengths are looked up in the second. Lookup cost barely grows with the rule count, and no shuffle is needed.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    run_start_mask,
)
from tillhouse.llm.digest_array import DigestArray, distribute_file, serialize
from tillhouse.llm.tasks import Columns, sanitize_text, with_arrow_columns

ALLOW = "allow"
BLOCK = "block"

_HOST_PATH_PATTERN = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class RuleIndex:
    """Names of the distributed index files, and the maximum number of domain labels in any rule's host."""

    hosts_file: str
    rules_file: str
    max_labels: int

    def match(self, urls: pa.Array) -> Columns:
        """Return the host, path, longest matching rule and that rule's verdict for each URL."""
        known_hosts = DigestArray.fetched(self.hosts_file)
        rules = DigestArray.fetched(self.rules_file)
        parts = pc.extract_regex(urls, _HOST_PATH_PATTERN)
        hosts, paths = (
            pc.struct_field(parts, name).fill_null("") for name in ("host", "path")
        )
        hosts, path_strings = pc.ascii_lower(hosts), paths.to_pylist()

        candidates = [
            (url_idx, domain)
            for url_idx, host in enumerate(hosts.to_pylist())
            for domain in self._domains_of(host)
        ]
        matches = known_hosts.find([domain for _, domain in candidates])
        lengths, offsets = from_list_array(
            known_hosts.rows["path_lengths"].take(matches[matches >= 0])
        )
        candidates = [
            candidates[index]
            for index in np.flatnonzero(matches >= 0)[
                offsets_to_parent_indices(offsets)
            ]
        ]
        matches = rules.find(
            [
                domain + path_strings[url_idx][:length]
                for (url_idx, domain), length in zip(candidates, lengths)
            ]
        )

        matched_url_idx, matches = (
            np.array([url_idx for url_idx, _ in candidates], np.int64)[matches >= 0],
            matches[matches >= 0],
        )
        # Ties go to the longer domain: the sort is stable, and each URL's candidates list longer domains first.
        order = np.lexsort(
            (
                -pc.utf8_length(rules.rows["key"].take(matches)).to_numpy(),
                matched_url_idx,
            )
        )
        best_match_idx = order[run_start_mask(matched_url_idx[order])]
        rule_idx = np.full(len(urls), -1)
        rule_idx[matched_url_idx[best_match_idx]] = matches[best_match_idx]
        best_rules = rules.rows.take(pa.array(rule_idx, mask=rule_idx < 0))
        return {
            "host": hosts,
            "path": paths,
            "rule": best_rules["key"],
            "verdict": best_rules["verdict"],
        }

    def _domains_of(self, host: str) -> list[str]:
        labels = host.rsplit(".", self.max_labels)[-self.max_labels :]
        return [".".join(labels[start:]) for start in range(len(labels))]


def index_rules(
    spark: SparkSession, rules: Iterable[Rule], max_rules: int = 20_000_000
) -> RuleIndex:
    """Build a rule index and distribute it to the executors. If a rule has both verdicts, block takes precedence.

    The index is copied to each executor's disk, so more than ``max_rules`` rules raises ``ValueError``.
    """
    verdicts, path_lengths = {}, defaultdict(set)
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"A rule needs a verdict, a host and a path from the root, not {(verdict, host, path)}."
            )
        host = host.translate(_ASCII_LOWER)
        path_lengths[host].add(len(path))
        if verdicts.get(host + path) != BLOCK:
            verdicts[host + path] = verdict
        if len(verdicts) > max_rules:
            raise ValueError(f"The list has more than {max_rules} rules.")
    hosts_table = pa.table(
        [list(path_lengths), list(map(sorted, path_lengths.values()))],
        schema=pa.schema({"key": pa.string(), "path_lengths": pa.list_(pa.int32())}),
    )
    rules_table = pa.table(
        [list(verdicts), list(verdicts.values())],
        schema=pa.schema({"key": pa.string(), "verdict": pa.string()}),
    )
    max_labels = 1 + max((host.count(".") for host in path_lengths), default=0)
    return RuleIndex(
        distribute_file(spark, serialize(hosts_table)),
        distribute_file(spark, serialize(rules_table)),
        max_labels,
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict`` (``default`` if no rule matches).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port, and is ASCII-lowercased.
    The path ends at ``?`` or ``#``. A URL that is null or lacks ``://`` has an empty host and path and matches no rule.
    Ties between rules of equal length go to the longer host. Identical rows get identical results.
    """
    schema = "host string, path string, rule string, verdict string"
    matched = with_arrow_columns(pages, sanitize_text(url_column), index.match, schema)
    return matched.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
