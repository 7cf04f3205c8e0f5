"""Find credentials in texts with a trigram index and regular expressions.

From every rule's expression follows which character trigrams a match must
contain, as a Boolean query ("all of one of these sets").  The index lists, for
each trigram of these queries, the texts that hold it.  Intersecting and uniting
these postings as the queries ask leaves each rule's candidates, and only those
are searched with its expression; rules without a mandatory trigram search every
text.  An index can be written as a table and used again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import read_table


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its ``group`` has ``min_length`` or
    more characters.  The pattern must mean the same in Java and Python."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
MAX_STRINGS, MAX_CLASS, BITS = 64, 8, 60

# All trigrams of one of the sets; a query is a list of these, all required.
Choice = frozenset[frozenset[str]]


def _choice(strings: Iterable[str]) -> Choice | None:
    """What a match needs if it contains one of ``strings``."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in sets else frozenset(s for s in sets if not any(o < s for o in sets))


_TOKEN = re.compile(r"(?:[?*+]|\{[0-9,]+\})[?+]?|\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?i?:|.", re.DOTALL)


def _texts_of(token: str) -> set[str] | None:
    """The texts, in lower case, that a character or class can match, if few."""
    if token[0] == "[":
        inside = _TOKEN.findall(token[1:-1])
        few = len(inside) <= MAX_CLASS and inside[0] != "^" and "-" not in inside[1:-1]
        texts = [_texts_of(t) for t in inside] if few else [None]
        return None if None in texts else set().union(*texts)
    if token[:2] == "\\x":
        return {chr(int(token[2:], 16)).lower()}
    if token[0] == "\\":
        return None if token[1].isalnum() else {token[1]}
    return None if token in "^$." else {token.lower()}


def _branches(tokens: list[str]) -> list[list]:
    """Take a group's alternatives off the (reversed) tokens: lists of what
    follows each other, each with its quantifier; a group is such a list."""
    branches: list[list] = [[]]
    while tokens and (token := tokens.pop()) != ")":
        if token == "|":
            branches.append([])
            continue
        part = _branches(tokens) if token[0] == "(" else _texts_of(token)
        times = tokens.pop() if tokens and tokens[-1][0] in "?*+{" else ""
        branches[-1].append((part, times))
    return branches


def _walk(branch: list, query: list[Choice]) -> set[str] | None:
    """Add to ``query`` what a branch needs; return all its texts if those are
    few enough to list."""
    strings, listed = {""}, True

    def close() -> None:
        nonlocal strings, listed
        if (found := _choice(strings)) is not None:
            query.append(found)
        strings, listed = {""}, False

    for part, times in branch:
        own, inner = part, []
        if isinstance(part, list):
            texts = [_walk(part[0], inner)] if len(part) == 1 else [_walk(other, []) for other in part]
            own = None if None in texts else set().union(*texts)
        if times:
            own, inner = own | {""} if own is not None and times[0] == "?" else None, []
        if own is None or len(strings) * len(own) > MAX_STRINGS:
            close()
            query += inner
        else:
            strings = {a + b for a, b in product(strings, own)}
    if listed:
        return strings
    close()
    return None


def trigram_query(pattern: str) -> list[Choice]:
    """The trigrams (lower case) that every match of ``pattern`` contains; an
    empty list if none is mandatory, or if the pattern looks around."""
    if re.search(r"\(\?(?!i?:)", pattern):
        return []
    query: list[Choice] = []
    strings = _walk([(_branches(_TOKEN.findall(pattern)[::-1]), "")], query)
    if strings and (found := _choice(strings)) is not None:
        query.append(found)
    return query


def _trigrams(rules: Iterable[Rule]) -> list[str]:
    return sorted({t for rule in rules for choice in trigram_query(rule.pattern) for s in choice for t in s})


def index_trigrams(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """The postings of the rules' trigrams: ``trigram`` and ``id``, one row for
    each trigram that a text holds in either case.  Null texts hold none."""
    lowered = texts.select(F.col(id_col).alias("id"), F.lower(text_col).alias("lowered"))
    held = F.array(*(F.when(F.contains("lowered", F.lit(t)), t) for t in _trigrams(rules)))
    return lowered.select(F.explode(F.array_compact(held)).alias("trigram"), "id")


def _passes(rule: Rule, trigrams: list[str]) -> Column:
    """Whether an id is in the postings that the rule's query combines.
    ``postings_k`` has a bit for each of the k-th ``BITS`` trigrams."""
    result = F.lit(True)
    for choice in trigram_query(rule.pattern):
        either = F.lit(False)
        for wanted in choice:
            masks: dict[int, int] = {}
            for trigram in wanted:
                word, bit = divmod(trigrams.index(trigram), BITS)
                masks[word] = masks.get(word, 0) | 1 << bit
            both = F.lit(True)
            for word, mask in masks.items():
                both &= F.col(f"postings_{word}").bitwiseAND(F.lit(mask).cast("long")) == F.lit(mask).cast("long")
            either |= both
        result &= either
    return result


def find_candidates(index: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Each ``id`` that may match a rule with mandatory trigrams, and the ranks
    of these rules as bits in ``candidate_of``."""
    trigrams = _trigrams(rules)
    words = [F.bit_or(F.coalesce(*(F.when(F.col("trigram") == t, F.lit(1 << i).cast("long")) for i, t in enumerate(trigrams[k:k + BITS])), F.lit(0).cast("long")))
             .alias(f"postings_{k // BITS}") for k in range(0, len(trigrams), BITS)]
    if not words:
        return index.select("id", F.lit(0).cast("long").alias("candidate_of")).limit(0)
    asked = [(rank, rule) for rank, rule in enumerate(rules) if trigram_query(rule.pattern)]
    bits = sum((F.when(_passes(rule, trigrams), F.lit(1 << rank)).otherwise(0).cast("long") for rank, rule in asked), F.lit(0).cast("long"))
    return index.groupBy("id").agg(*words).select("id", bits.alias("candidate_of")).where("candidate_of > 0")


def _spans(text: Column, matches: Column, rule: Rule, rank: int) -> Column:
    """The matches' places, from the lengths of the texts between them."""
    kind, shape = F.lit(rule.kind), "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)).alias("gap"),
                         matches.alias("match"), values.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), kind.alias("kind"), end.alias("end"))
        fits = F.length(part["value"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(shape).alias("spans"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(shape).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, first, step, lambda done: done["spans"])).otherwise(F.array().cast(shape))


def find_secrets(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES, index: DataFrame | None = None) -> DataFrame:
    """List the credentials in every text: ``id_col`` and ``secrets``, an array
    of (start, rank, kind, end) by start, then in the order of the rules.

    Places count code points, the end is exclusive.  A rule's matches are the
    leftmost ones that do not overlap; different rules may.  Null and empty
    texts have none; repeated rows are searched one by one, and texts that share
    an id, or have none, are candidates together.  ``index`` is what
    ``index_trigrams`` gave for these texts and rules, if it was stored."""
    rows = texts.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    candidates = find_candidates(index_trigrams(texts, id_col, text_col, rules) if index is None else index, rules)
    asked = rows.join(candidates.withColumnRenamed("id", "candidate_id"), F.col("id").eqNullSafe(F.col("candidate_id")), "left")
    none = F.array().cast("array<string>")

    def matches(rank: int, rule: Rule) -> Column:
        found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        if not trigram_query(rule.pattern):
            return found
        return F.when(F.col("candidate_of").bitwiseAND(F.lit(1 << rank).cast("long")) != 0, found).otherwise(none)

    matched = asked.select("id", "text", *(matches(rank, rule).alias(f"matches_{rank}") for rank, rule in enumerate(rules)))
    spans = [_spans(F.col("text"), F.col(f"matches_{rank}"), rule, rank) for rank, rule in enumerate(rules)]
    return matched.select(F.col("id").alias(id_col), F.sort_array(F.concat(*spans)).alias("secrets"))


def _number_of(rank: int) -> Column:
    return F.size(F.filter("secrets", lambda span: span["rank"] == rank)).cast("long")


def digest_secrets(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Count the base rules' credentials of each row by kind, digest their
    places, and list all places as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_number_of(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(id_col, *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest the credentials of all documents."""
    return digest_secrets(find_secrets(read_table(spark, folder, "documents")))
