"""Allow and block rules for URLs, by a sorted sweep over reversed hosts.

A host's labels in reverse order, each followed by a separator, make its key:
``news.example.org`` becomes ``org|example|news|``. A rule fits its own host
and all below it, which are exactly the keys that begin with the rule's key,
so each rule is an interval of keys. URLs and rules are cut into the same key
ranges and sorted; one sweep over each range keeps the stack of rules whose
interval is open and looks up the path in each of them.

The ranges come from a bounded sample of the URLs. A range ends at a host and a
hash of the row, so one host with most of the pages fills many ranges. A rule
goes to every range its interval meets.

Defined cases: a null URL or one without ``://`` has an empty host and path;
null page ids and repeated rows each keep their row; a rule with a null host or
action is ignored, and a null path fits every path; of rules alike in host and
path, block wins; without any rule the default verdict holds.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "\x01"
LAST = "\U0010ffff"
SAMPLES_PER_RANGE = 50


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    labels = F.array_join(F.reverse(F.split(host, r"\.")), SEPARATOR)
    return F.when(host == "", F.lit("")).otherwise(F.concat(labels, F.lit(SEPARATOR)))


def _cut_points(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Bounds between ranges of about as many rows each, from a bounded sample."""
    rows = keyed.count()
    wanted = ranges * SAMPLES_PER_RANGE
    if ranges < 2 or not rows:
        return []
    sample = keyed.select("key", "lot").where(
        F.pmod(F.xxhash64("lot"), F.lit(1_000_000)) < F.lit(min(1_000_000, 1_000_000 * wanted // rows + 1))
    )
    found = sorted((r.key, r.lot) for r in sample.limit(4 * wanted).collect())
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if found else []


class _Node:
    """The rules of one host whose interval is open."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.rules, self.lengths = key, host, {}, []

    def add(self, path: str, action: str) -> None:
        if self.rules.get(path) != "block":
            self.rules[path] = action
        if len(path) not in self.lengths:
            self.lengths.append(len(path))
            self.lengths.sort(reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if len(path) >= n and path[:n] in self.rules), None)


def _sweep(default: str):
    def run(batches):
        stack: list[_Node] = []
        for batch in batches:
            rules, verdicts = [], []
            pages = batch[~batch["is_rule"]]
            for key, is_rule, host, path, action in zip(
                batch["key"], batch["is_rule"], batch["host"], batch["path"], batch["action"]
            ):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if is_rule:
                    if not stack or stack[-1].key != key:
                        stack.append(_Node(key, host))
                    stack[-1].add(path, action)
                    continue
                fits = [(len(n.host) + len(p), len(n.host), n, p) for n in stack if (p := n.longest(path)) is not None]
                if fits:
                    _, _, node, prefix = max(fits, key=lambda x: x[:2])
                    rules.append(node.host + prefix)
                    verdicts.append(node.rules[prefix])
                else:
                    rules.append(None)
                    verdicts.append(default)
            if len(pages):
                yield pages[["page_id", "host", "path"]].assign(rule=rules, verdict=verdicts)

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and action (allow or block). Returns page_id,
    host, path, rule and verdict.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = url_host(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), url_path(F.col("url")).alias("path")).select(
        host_key(F.col("host")).alias("key"), F.xxhash64("page_id", "path").alias("lot"),
        F.lit(False).alias("is_rule"), "page_id", "host", "path", F.lit(None).cast("string").alias("action"),
    )
    cuts = _cut_points(keyed, ranges)

    def place_pages(batches):
        for b in filter(len, batches):
            yield b.assign(range=[bisect_right(cuts, x) for x in zip(b["key"], b["lot"])])

    def place_rules(batches):
        for b in filter(len, batches):
            first = [bisect_left(cuts, (k,)) for k in b["key"]]
            last = [bisect_right(cuts, (k + LAST,)) for k in b["key"]]
            yield b.assign(range=[range(x, y + 1) for x, y in zip(first, last)]).explode("range").astype({"range": "int32"})

    named = rules.where("host IS NOT NULL AND action IS NOT NULL").select(
        ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action"
    )
    rule_rows = named.select(
        host_key(F.col("host")).alias("key"), F.lit(0).cast("long").alias("lot"), F.lit(True).alias("is_rule"),
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "action",
    )
    schema = keyed.withColumn("range", F.lit(0)).schema
    placed = keyed.mapInPandas(place_pages, schema).unionByName(rule_rows.mapInPandas(place_rules, schema))
    swept = placed.repartitionById(ranges, F.col("range")).sortWithinPartitions("key", F.desc("is_rule"))
    out = keyed.select("page_id", "host", "path").withColumns({"rule": F.lit("").cast("string"), "verdict": F.lit("")}).schema
    for field in out:
        field.nullable = True
    return swept.mapInPandas(_sweep(default), out)
