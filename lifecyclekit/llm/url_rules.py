"""Allow and block rules for URLs, held as a sorted array of digests.

A rule is a host with a path prefix, such as ``example.org/en/``, and fits the
host and all its subdomains. The rules' 64-bit hashes are sorted into one file
that every machine maps into memory once, whatever the number of its workers.
All host and path prefixes of a batch of URLs are looked up by binary search,
and each hit is confirmed against the rule's stored text.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


class RuleArray:
    """Rules in one memory-mapped file: sorted keys, ends of the texts, verdicts, texts."""

    def __init__(self, path: str):
        n = self.n = int(np.fromfile(path, "<i8", 1)[0])
        whole = np.memmap(path, "u1", "r")
        self.keys = whole[8:8 + 8 * n].view("<u8")
        self.ends = whole[8 + 8 * n:16 + 16 * n].view("<i8")
        self.allows = whole[16 + 16 * n:16 + 17 * n]
        self.texts = whole[16 + 17 * n:]

    @staticmethod
    def write(path: str, rules: Sequence[tuple[str, bool]], key=xxhash.xxh64_intdigest) -> None:
        """Writes (rule, whether it allows) pairs in the order of their keys."""
        keys = np.array([key(rule.encode()) for rule, _ in rules], "<u8")
        order = np.argsort(keys, kind="stable")
        texts = [rules[i][0].encode() for i in order]
        with open(path, "wb") as out:
            np.array([len(rules)], "<i8").tofile(out)
            keys[order].tofile(out)
            np.cumsum([0, *map(len, texts)]).astype("<i8").tofile(out)
            np.array([rules[i][1] for i in order], "u1").tofile(out)
            out.write(b"".join(texts))

    def find(self, texts: Sequence[str], key=xxhash.xxh64_intdigest) -> np.ndarray:
        """The position of each text among the rules, or -1."""
        found = np.full(len(texts), -1)
        if not self.n or not len(texts):
            return found
        keys = np.fromiter((key(t.encode()) for t in texts), "<u8", len(texts))
        at = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero(self.keys[np.minimum(at, self.n - 1)] == keys):
            text, k = texts[i].encode(), at[i]
            while k < self.n and self.keys[k] == keys[i]:  # other rules can have the same key
                if self.texts[self.ends[k]:self.ends[k + 1]].tobytes() == text:
                    found[i] = k
                    break
                k += 1
        return found


def _ship(spark: SparkSession, rules: Sequence[tuple[str, bool]]) -> str:
    """Writes the rules to a file that Spark copies to every executor."""
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, True)
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    RuleArray.write(os.path.join(folder, name), rules)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``df`` with columns ``host, path, rule, verdict``.

    ``rules`` are (host, path prefix, ``allow`` or ``block``), each host and
    path once. The longest rule that fits decides; where none fits, ``rule``
    is null and the verdict ``otherwise``, as for an address that is on no
    list. A missing address, or one without ``://``, has an empty host and
    path and fits no rule. Input columns with the names of the new ones are
    replaced.
    """
    if len({(h, p) for h, p, _ in rules}) != len(rules) or any(
            not h or p[:1] != "/" or v not in ("allow", "block") for h, p, v in rules):
        raise ValueError("a rule needs a host, a path that starts with /, and allow or block, and stands once")
    file = _ship(df.sparkSession, [(host + path, verdict == "allow") for host, path, verdict in rules])
    most_labels = max((h.count(".") + 1 for h, _, _ in rules), default=0)
    path_lengths = sorted({len(p) for _, p, _ in rules})

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        tried, rows = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.rsplit(".", most_labels)[-most_labels:] if host and most_labels else []
            for n in range(1, len(labels) + 1):
                parent = ".".join(labels[-n:])
                for length in path_lengths:
                    if length <= len(path):
                        tried.append(parent + path[:length])
                        rows.append(row)
        array = RuleArray(SparkFiles.get(file))
        found = array.find(tried)
        rule, verdict = [None] * len(hosts), [otherwise] * len(hosts)
        for i in sorted(np.flatnonzero(found >= 0), key=lambda i: len(tried[i])):
            rule[rows[i]] = tried[i]
            verdict[rows[i]] = "allow" if array.allows[found[i]] else "block"
        return pd.DataFrame({"rule": rule, "verdict": verdict}, dtype="object")

    judged = df.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    return judged.withColumn("_decision", decide("host", "path")).withColumn("rule", F.col("_decision.rule")).withColumn(
        "verdict", F.col("_decision.verdict")).drop("_decision")
