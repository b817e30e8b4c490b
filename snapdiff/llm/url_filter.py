"""Judging URLs by a few host and path rules and by a long list of addresses.

The list is first asked through a blocked Bloom filter: every listed address
sets one bit in each word of one block, so a URL needs a single look at a single
row of a small table that every executor holds. Only URLs that the filter lets
through are shuffled to the list itself, where false positives fall away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import stored

#: Words of 64 bits in a block; a listed address sets one bit in each.
WORDS = 8
#: Listed addresses per block: about 16 bits for each, and 1 in 1,000 other URLs let through.
PER_BLOCK = 32
#: Most blocks a filter has: 16 MB of bits. A list of over eight million
#: addresses lets more URLs through to the exact join, but none is misjudged.
MAX_BLOCKS = 1 << 18
#: Query parameters that say how a reader came, not which page it is.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host behind the first ``://``, its A-Z lower-cased, and the path up to ``?`` or ``#``.

    Both are empty for a null URL and for one without ``://``.
    """
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page: null for a null URL and one without a host.

    Scheme, ``www.``, a default port, the fragment, slashes at the end and
    tracking parameters go; other parameters are put in order.
    """
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)?$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING)))
    return F.when(host != "", F.concat(
        host, F.regexp_replace(path, "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host`` + ``path``, and its verdict; null where none fits.

    ``rules``: verdict, host and path. A rule holds for its host and all
    subdomains, on paths that begin with its own.
    """
    name = verdict = F.lit(None).cast("string")
    for what, of, begin in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit(begin))
        name, verdict = F.when(fits, of + begin).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def bits(address: Column) -> list[Column]:
    """The bit that an address sets in each word of its block."""
    places = F.xxhash64(F.lit(1), address)
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """A row of ``WORDS`` words for each block that has an ``address``."""
    return (addresses.select(F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block"),
                             *(bit.alias(f"word{i}") for i, bit in enumerate(bits(F.col("address")))))
            .groupBy("block").agg(*(F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS))))


def judge_urls(rows: DataFrame, url: str, listed: DataFrame, rules: list[tuple[str, str, str]],
               listed_verdict: str = "block", other_verdict: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides. Where none fits, a URL whose canonical
    form is that of a URL in the first column of ``listed`` gets
    ``listed_verdict``, any other one ``other_verdict``.

    A null or malformed URL has an empty host and path and is not listed;
    repeated rows come back each, nulls and repeated entries of the list count
    for nothing, an empty list lists nothing, an empty table stays empty, and
    input columns with the new names are replaced. URLs of any length are read
    whole.
    """
    made = ("host", "path", "rule", "verdict")
    others = [name for name in rows.columns if name not in made]
    address = canonical(listed[listed.columns[0]].cast("string")).alias("address")
    known = stored(listed.select(address).where("address is not null").distinct(), "listed-addresses")
    blocks = min(MAX_BLOCKS, 1 + known.count() // PER_BLOCK)
    words = bloom_filter(known, blocks)

    text = F.col(f"_row.`{url}`").cast("string")
    host, path = host_and_path(text)
    plain = rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("_row")).select("_row", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = plain.select("_row", "host", "path", rule.alias("rule"), verdict.alias("ruled")).withColumn(
        "sought", F.when(F.col("rule").isNull(), canonical(text)))
    asked = judged.join(F.broadcast(words), F.pmod(F.xxhash64("sought"), F.lit(blocks)) == F.col("block"), "left")
    held = F.lit(True)
    for i, bit in enumerate(bits(F.col("sought"))):
        held = held & (F.col(f"word{i}").bitwiseAND(bit) != 0)
    possible = F.coalesce(held & F.col("sought").isNotNull(), F.lit(False))
    result = lambda verdict: [*(F.col(f"_row.`{name}`").alias(name) for name in others), "host", "path", "rule", verdict.alias("verdict")]
    found = asked.where(possible).join(known, F.col("sought") == F.col("address"), "left").select(
        *result(F.when(F.col("address").isNotNull(), listed_verdict).otherwise(other_verdict)))
    return asked.where(~possible).select(*result(F.coalesce("ruled", F.lit(other_verdict)))).unionAll(found)
