"""Licence detection in texts by ordered signature rules, in Spark SQL functions only."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import output_path
from .exact_dedup import lower_ascii

#: What separates words: every ASCII character that is neither a digit nor a letter, upper case included.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always give their label wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Rule:
    """A signature: tried only on texts holding ``keyword``; a smaller ``priority`` is stronger."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Patterns apply to lower-case words joined by single spaces, so "v2.0" reads "v2 0".
_LIC = "licen[cs]e"
_GNU = {  # label stem: name in running text, short name, versions
    "gpl": ("(?:gnu )?general public", "gpl", ("1", "2", "3")),
    "lgpl": ("(?:gnu )?(?:lesser|library) general public", "lgpl", ("2", "2 1", "3")),
    "agpl": ("(?:gnu )?affero general public", "agpl", ("1", "3")),
    "gfdl": ("(?:gnu )?free documentation", "gfdl", ("1 1", "1 2", "1 3")),
}
_CC = {"by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial",
       "by nd": "attribution no ?deriv(?:ative)?s?", "by nc sa": "attribution non ?commercial share ?alike",
       "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
_NAMED = {  # label stem: name before the word licence, keyword, versions
    "apache": ("apache(?: software)?", "apache", ("1 0", "1 1", "2 0")),
    "mpl": ("mozilla public", "mozilla", ("1 0", "1 1", "2 0")),
    "epl": ("eclipse public", "eclipse", ("1 0", "2 0")),
    "cddl": ("common development and distribution", "common development", ("1 0", "1 1")),
    "eupl": ("european union public", "european union", ("1 0", "1 1", "1 2")),
    "osl": ("open software", "open software", ("1 0", "2 0", "2 1", "3 0")),
    "afl": ("academic free", "academic free", ("1 2", "2 0", "2 1", "3 0")),
    "artistic": ("artistic", "artistic", ("1 0", "2 0")),
    "bsl": ("boost software", "boost", ("1 0",)),
    "odbl": ("open database", "open database", ("1 0",)),
    "ofl": ("(?:sil )?open font", "open font", ("1 0", "1 1")),
    "cecill": ("cecill(?: free software)?", "cecill", ("1 0", "2 0", "2 1")),
    "lppl": ("latex project public", "latex project", ("1 0", "1 2", "1 3")),
    "zpl": ("zope public", "zope", ("2 0", "2 1")),
    "php": ("php", "php", ("3 0", "3 01")),
    "psf": ("python software foundation", "python software", ("2",)),
}
# What may stand before a short identifier: the marker, and up to three others joined by "or" or "and".
_MORE = "(?: (?:by|sa|nc|nd|clause|only|or later|[0-9]{1,2}[a-z]?))?" * 5
_MARKED = f"(?<=spdx license identifier {f'(?:[a-z0-9]{{1,12}}{_MORE} (?:or|and) )?' * 3})"
_SINGLE = (
    Rule("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person "
         r"obtaining a copy of this software", 1, 1.0),
    Rule("mit", "mit", rf"(?:released|licen[cs]ed|distributed|available) under (?:the )?(?:terms of the )?mit(?: {_LIC})?", 2, 0.95),
    Rule("mit", "mit", rf"mit {_LIC}", 3, 0.8),
    Rule("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for "
         r"any purpose with or without fee is hereby granted", 1, 1.0),
    Rule("isc", "isc", rf"isc {_LIC}", 3, 0.8),
    Rule("bsd-2-clause", "bsd", r"(?:simplified|2 clause) bsd|bsd 2 clause", 2, 0.95),
    Rule("bsd-3-clause", "bsd", r"(?:modified|new|revised|3 clause) bsd|bsd 3 clause", 2, 0.95),
    Rule("bsd-4-clause", "bsd", r"(?:original|4 clause) bsd|bsd 4 clause", 2, 0.95),
    Rule("bsd", "redistributions of source code", r"redistributions of source code must retain the (?:above )?copyright notice", 1, 1.0),
    Rule("bsd", "bsd", rf"bsd(?: style)? {_LIC}", 3, 0.8),
    Rule("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 1, 1.0),
    Rule("unlicense", "unlicense", r"the unlicense", 3, 0.8),
    Rule("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 2, 0.95),
    Rule("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|to|into) the public domain", 3, 0.8),
    Rule("wtfpl", "wtfpl", r"wtfpl", 3, 0.8),
    Rule("zlib", "zlib", rf"zlib(?: libpng)? {_LIC}", 3, 0.8),
    Rule("proprietary", "all rights reserved", r"all rights reserved", 4, 0.4),
)


def signature_rules() -> list[Rule]:
    """All rules in their order: single signatures, then one for each licence, version and wording."""
    rules = list(_SINGLE)
    for stem, (name, short, versions) in _GNU.items():
        tail = "free documentation" if stem == "gfdl" else "general public"
        for version in versions:
            label = f"{stem}-{version.replace(' ', '.')}"
            for later, end in (("-or-later", " (?:or (?:at your option )?any later version|or later)"), ("", "")):
                rules += [
                    Rule(label + later, tail, rf"{name} {_LIC}(?: as published by the free software foundation)?"
                         rf"(?: either)?(?: version| v)? ?{version}(?: 0)?{end}", 1 if end else 2, 0.95),
                    Rule(label + later, tail, rf"version {version}(?: 0)?{end} of the {name} {_LIC}",
                         1 if end else 2, 0.95),
                    Rule(label + later, short, rf"(?:gnu )?{short} ?v?(?:ersion )?{version}(?: 0)?{end}", 1 if end else 2, 0.9)]
        rules += [Rule(stem, tail, rf"{name} {_LIC}", 3, 0.8), Rule(stem, short, rf"(?:gnu )?{short} {_LIC}", 3, 0.8)]
    for (code, name), version in product(_CC.items(), ("1 0", "2 0", "2 5", "3 0", "4 0")):
        label = f"cc-{code.replace(' ', '-')}-{version.replace(' ', '.')}"
        rules += [Rule(label, "cc by", rf"cc {code} {version}", 2, 0.95),
                  Rule(label, "creative commons", rf"creative commons {name} {version}", 2, 0.95)]
    for code, name in _CC.items():
        label = f"cc-{code.replace(' ', '-')}"
        rules += [Rule(label, "cc by", rf"cc {code}", 3, 0.8),
                  Rule(label, "creative commons", rf"creative commons {name}", 3, 0.8)]
    for stem, (name, keyword, versions) in _NAMED.items():
        rules += [Rule(f"{stem}-{v.replace(' ', '.')}", keyword,
                       rf"{name} {_LIC}(?: version| v)? ?{v.removesuffix(' 0')}(?: 0)?", 2, 0.95) for v in versions]
        rules.append(Rule(stem, keyword, rf"{name} {_LIC}", 3, 0.8))
        rules += [Rule(f"{stem}-{v.replace(' ', '.')}", "spdx license identifier",
                       rf"{_MARKED}{stem} {v if ' ' in v else v + ' 0'}[a-z]?", 1, 1.0) for v in versions]
    # GNU, Creative Commons, BSD and CC0 identifiers read like the short names above.
    rules += [Rule(name, "spdx license identifier", f"{_MARKED}{name}", 1, 1.0)
              for name in ("mit", "isc", "zlib", "unlicense", "wtfpl")]
    rules += [Rule(f"{stem}-2.0", f"{stem} 2 0", f"{stem} 2 0(?! [0-9])", 2, 0.9) for stem in ("apache", "mpl", "epl")]
    return rules


def _words(text: Column) -> Column:
    """Number of words in text where every word has a space of its own on each side."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(" ")))) / 2).cast("long")


def _phrases(text: Column, n_words: Column) -> list[Column]:
    """``n_base, first_word, last_word, base`` (array of labels) of :data:`PHRASES` in spaced-out text."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        wide = f" {phrase.replace(' ', '  ')} "
        found = F.contains(text, F.lit(wide))
        counts.append(F.when(found, ((F.length(text) - F.length(F.replace(text, F.lit(wide)))) / len(wide))
                             .cast("long")).otherwise(0))
        firsts.append(F.when(found, _words(F.substring_index(text, wide, 1))))
        lasts.append(F.when(found, n_words - _words(F.substring_index(text, wide, -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return [sum(counts[1:], counts[0]).alias("n_base"), F.least(*firsts).alias("first_word"),
            F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base")]


def _detections(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Labels of the detections that no other contains: ``id, found`` (array), ``score``."""
    table = F.from_json(F.lit(json.dumps([asdict(r) | {"place": i, "pattern": f"(?<= )(?:{r.pattern})(?= )"}
                                          for i, r in enumerate(rules)])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double,place:int>>")
    hits = texts.select("id", "text", F.explode(F.filter(
        table, lambda r: F.contains("text", r["keyword"]) & F.regexp_like("text", r["pattern"]))).alias("r"))
    # A match starts after the text before it: the pieces between matches and the matches themselves.
    matches = hits.select("id", "r", F.posexplode(F.arrays_zip(
        F.expr("split(text, r.pattern, -1)").alias("gap"),
        F.expr("regexp_extract_all(text, r.pattern, 0)").alias("match"))).alias("n", "m"))
    so_far = Window.partitionBy("id", "r.place").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.length("m.match"), F.lit(0))
    spans = (matches.withColumn("stop", F.sum(F.length("m.gap") + size).over(so_far))
             .withColumn("start", F.col("stop") - size).filter(F.col("m.match").isNotNull())
             .select("id", "start", "stop", "r.label", "r.priority", "r.confidence", "r.place"))
    # In this order, whatever contains a span comes before it.
    earlier = (Window.partitionBy("id").orderBy("start", F.desc("stop"), "priority", "place")
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.lit(False)
    for level in sorted({r.priority for r in rules}):
        reach = F.max(F.when(F.col("priority") <= level, F.col("stop"))).over(earlier)
        inside = F.when(F.col("priority") == level, F.coalesce(reach >= F.col("stop"), F.lit(False))).otherwise(inside)
    return (spans.withColumn("inside", inside).filter(~F.col("inside"))
            .groupBy("id").agg(F.collect_set("label").alias("found"), F.max("confidence").alias("score")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] | None = None) -> DataFrame:
    """Licence labels of every row: ``id_col, n_words, n_base, first_word, last_word, base_labels,
    labels, score``.

    Words are runs of digits, letters and non-ASCII characters after lower-casing A-Z. ``n_base``
    counts the places of :data:`PHRASES`, ``first_word`` and ``last_word`` are their smallest and
    largest start (NULL without any). Signature rules run only on texts that hold some rule's
    keyword. A detection inside one of equal or stronger priority is suppressed; labels of those
    left are added to the phrases' own. ``score`` is the best confidence among them, 0 without any.

    A NULL or empty text has no words and no labels ('' in both label columns). Ids must be unique
    and not NULL. Texts are read once: the counts, and the few texts with a keyword, are written to
    the job's shared output folder, and rules are a constant inside the plan.
    """
    rules = signature_rules() if rules is None else rules
    spark = docs.sparkSession
    text = F.concat(F.lit(" "), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), F.lit(" "))
    wide = docs.select(F.col(id_col).alias("id"), F.regexp_replace(text, NO_WORD, "  ").alias("wide")).select(
        "id", F.expr("substring(wide, 2, length(wide) - 2)").alias("wide"))
    keywords = sorted({r.keyword.replace(" ", "  ") for r in rules})
    gate = F.exists(F.from_json(F.lit(json.dumps(keywords)), "array<string>"), lambda k: F.contains("wide", k))
    counted = wide.withColumn("n_words", _words(F.col("wide")))
    folder = output_path(spark, "license-scan")
    (counted.select("id", "n_words", *_phrases(F.col("wide"), F.col("n_words")),
                    F.when(gate, F.replace("wide", F.lit("  "), F.lit(" "))).alias("text"))
     .write.parquet(folder))
    read = spark.read.parquet(folder)
    found = _detections(read.filter(F.col("text").isNotNull()).select("id", "text"), rules)

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    added = F.coalesce(F.col("found"), F.array().cast("array<string>"))
    return read.drop("text").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        listed(F.col("base")).alias("base_labels"), listed(F.concat("base", added)).alias("labels"),
        F.coalesce("score", F.when(F.size("base") > 0, 0.8).otherwise(0.0)).alias("score"))
