"""Regular-expression search over titles for many patterns at once.

A pattern that contains fixed letters can only match titles that contain them
too.  So each pattern is tried on the titles that share its rarest run of up to
three letters, and only patterns without fixed letters are tried on all titles.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

GRAM = 3
PATTERNS_AT_ONCE = 500
#: Quoted text, an escaped mark, another escape, a class, a repetition, an ordinary character, or another sign.
PARTS = re.compile(r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\(?P<mark>[^\w\s])|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]"
                   r"|(?P<repeat>[?*+]|\{[^}]*\})|(?P<plain>[^\\\[\].^$()|])|(?P<sign>.)", re.DOTALL)


def fixed_texts(pattern: str) -> list[str]:
    """Texts that every match of a regular expression contains; none for one with groups or alternatives."""
    found = [""]
    for part in PARTS.finditer(pattern):
        text = part["quoted"] or part["mark"] or part["plain"]
        if part["sign"] and part["sign"] in "()|":
            return []
        if text:
            found[-1] += text
        elif part["repeat"]:
            # The repeated character may be absent; what follows it is apart from what is before.
            found[-1] = found[-1] if part["repeat"] == "+" else found[-1][:-1]
            found.append("")
        elif part["quoted"] is None:
            found.append("")
    return [text for text in found if text]


@F.pandas_udf(ArrayType(StringType()))
def fixed_grams(patterns: pd.Series) -> pd.Series:
    """The runs of three letters that any match contains, or the longest shorter text."""
    def grams(pattern: str) -> list[str]:
        texts = fixed_texts(pattern)
        size = min(GRAM, max(map(len, texts), default=0))
        return sorted({text[k:k + size] for text in texts for k in range(len(text) - size + 1)}) if size else []

    return patterns.map(grams)


def _title_grams(text: Column) -> Column:
    """All runs of one to three letters of a text."""
    def runs_of(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda k: F.substring(text, k, F.lit(n)))

    return F.array_distinct(F.concat(*[F.when(F.length(text) >= n, runs_of(n)).otherwise(F.array().cast("array<string>"))
                                       for n in range(1, GRAM + 1)]))


def posted_texts(postings: DataFrame, probes: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``postings`` and ``probes`` with the same gram that meet ``condition``.

    Only lists that are probed are moved, with their texts, so that a pair is
    tested where it meets and no candidate is moved again.
    """
    probed = postings.join(F.broadcast(probes.select("gram").distinct()), "gram", "left_semi")
    return probed.join(probes, (probed["gram"] == probes["gram"]) & condition).drop("gram")


def match_titles(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, title_id, title) for every title whose lower-cased text has a match of a pattern anywhere.

    ``titles`` holds title_id and title, ``patterns`` regular expressions in
    lower case, where a dot also matches line breaks; nulls match nothing.
    """
    titles = titles.select("title_id", "title", F.lower("title").alias("lower"))
    patterns = patterns.select("pattern").where("pattern is not null").distinct().withColumn("grams", fixed_grams("pattern"))
    matches = lambda text, pattern: F.regexp_like(text, F.concat(F.lit("(?s)"), pattern))

    postings = titles.select("*", F.explode(_title_grams(F.col("lower"))).alias("gram"))
    frequency = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("titles"))
    rarest = patterns.select("pattern", F.explode("grams").alias("gram")).join(frequency, "gram", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "gram")).alias("rarest"))
    tried = posted_texts(postings, rarest.select("pattern", "rarest.gram"), matches(F.col("lower"), F.col("pattern")))

    free = patterns.where("size(grams) = 0").select("pattern")
    blocks = free.count() // PATTERNS_AT_ONCE + 1
    free = free.groupBy(F.pmod(F.xxhash64("pattern"), F.lit(blocks)).alias("block")).agg(F.collect_list("pattern").alias("patterns"))
    every = titles.withColumn("block", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, blocks - 1))))).join(free, "block")
    every = every.withColumn("pattern", F.explode(F.filter("patterns", lambda p: matches(F.col("lower"), p))))
    return tried.select("pattern", "title_id", "title").unionByName(every.select("pattern", "title_id", "title"))
