"""Quality filtering by rules that vote, weighed by how well each one seems to work.

Every rule looks at one measure of a text and votes for good, votes for bad, or
abstains. No labels are used: expectation-maximisation over the counts of vote patterns
estimates how often each rule votes rightly, on good texts and on bad ones. The two differ:
a rule that looks for one fault clears nearly all good texts, but also the bad ones with
another fault. A text is kept if its posterior probability of being good reaches one half.
All text work is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import kept

SYMBOLS = "#*$%&|<>"
COMMON = r"""[\p{L}\s0-9.,;:'"()@/_+=?-]+"""  # letters, digits and marks of ordinary prose, addresses and numbers
REPEAT_WINDOW = 5
EM_ROUNDS = 12
PRIOR_GOOD = 0.8
PRIOR_RIGHT = {"good": 0.95, "bad": 0.6}
PRIOR_WEIGHT = 20.0

#: What each rule measures, under which value it votes for good, and from which on for bad. Between the two it abstains.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.005, 0.04),
    "marks": ("n_marks / n_words", 0.1, 0.3),
    "repeats": ("n_repeat_words / n_words", 0.1, 0.25),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.5),
    "shouts": ("n_shouts / n_words", 0.02, 0.1),
    "same_words": ("1 - n_distinct / least(n_words, 50 + n_words / 4)", 0.3, 0.5),
}


def _length_of_all(characters: str, text: str) -> Column:
    """Length of what is left of `text` when only `characters`, a class of a pattern, stay."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _window_codes() -> Column:
    """A hash for every window of five words, from the words' `codes`."""
    parts = ", ".join(f"codes[i + {k}]" for k in range(REPEAT_WINDOW))
    windows = F.expr(f"transform(sequence(0, size(codes) - {REPEAT_WINDOW}), i -> xxhash64({parts}))")
    return F.when(F.size("codes") >= REPEAT_WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def _repeated_words() -> Column:
    """Words covered by windows that occur twice or more. Only texts with such a window are sorted."""
    equal = lambda near: f"x.code = found[{near}].code"
    starts = F.expr(
        "aggregate(array(sort_array(transform(windows, (code, i) -> struct(code AS code, i AS at)))), array(0), (none, found) -> "
        f"sort_array(transform(filter(found, (x, k) -> k > 0 AND {equal('greatest(k - 1, 0)')}"
        f" OR k < size(found) - 1 AND {equal('least(k + 1, size(found) - 1)')}), x -> x.at)))"
    )
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda s, at: F.struct((s.n + F.least(F.lit(REPEAT_WINDOW), at - s.last)).alias("n"), at.alias("last")), lambda s: s.n,
    )
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), covered).otherwise(0).cast("long")


def measured_texts(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules and the base test read; a null text counts as empty."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    split = texts.select(
        "doc_id", "body",
        F.expr("filter(split(body, '[ \\\\x09-\\\\x0D]+'), w -> w <> '')").alias("words"),
        F.expr("filter(split(body, '\\n'), x -> x rlike '[^ \\\\x09-\\\\x0D]')").alias("lines"),
        F.regexp_replace("body", COMMON, "").alias("marks"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        _length_of_all(SYMBOLS, "marks").cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _length_of_all("!", "marks").alias("n_shouts"),
        F.length("marks").alias("n_marks"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    windows = counted.select("*", F.size(F.array_distinct("codes")).alias("n_distinct"), _window_codes().alias("windows"))
    return windows.select(*counted.drop("codes").columns, "n_distinct", _repeated_words().alias("n_repeat_words"))


def voted(measured: DataFrame) -> DataFrame:
    """A column for each rule: 1 for good, 0 for bad, null where it abstains. Texts without words get no vote."""
    value = lambda measure: F.expr(f"CASE WHEN n_words > 0 THEN {measure} END")
    return measured.withColumns({
        f"vote_{name}": F.when(value(measure) < good, 1).when(value(measure) >= bad, 0) for name, (measure, good, bad) in RULES.items()
    })


def quality_probability(prior: float, right: dict[str, dict[str, float]]) -> Column:
    """Posterior probability of good, from the share of good texts and how often each rule's votes are right in either class."""
    good, bad = F.lit(prior), F.lit(1 - prior)
    for name in RULES:
        vote, on_good, on_bad = F.col(f"vote_{name}"), right["good"][name], right["bad"][name]
        good *= F.when(vote == 1, on_good).when(vote == 0, 1 - on_good).otherwise(1.0)
        bad *= F.when(vote == 1, 1 - on_bad).when(vote == 0, on_bad).otherwise(1.0)
    return good / (good + bad)


def fitted(votes: DataFrame) -> tuple[float, dict[str, dict[str, float]]]:
    """Share of good texts, and how often each rule votes rightly on good and on bad texts.

    Expectation-maximisation runs over the counts of vote patterns, at most three to the power
    of the number of rules, however many the texts. The starting values stay as a weak prior,
    which also settles which class is the good one. A vote for bad never becomes a sign of
    good: a rule that would be reversed counts for nothing instead.
    """
    patterns = kept(votes.groupBy(*(f"vote_{n}" for n in RULES)).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    prior, right = PRIOR_GOOD, {c: dict.fromkeys(RULES, start) for c, start in PRIOR_RIGHT.items()}
    for _ in range(EM_ROUNDS):
        good = quality_probability(prior, right)
        share = {"good": good * F.col("n"), "bad": (1 - good) * F.col("n")}
        found = patterns.agg(
            F.sum("n").alias("texts"), F.sum(share["good"]).alias("good"),
            *(F.sum(F.when(F.col(f"vote_{n}") == v, share[c])).alias(f"{n}_{c}_right") for n in RULES for c, v in (("good", 1), ("bad", 0))),
            *(F.sum(F.when(F.col(f"vote_{n}").isNotNull(), share[c])).alias(f"{n}_{c}_votes") for n in RULES for c in PRIOR_RIGHT),
        ).first()
        smoothed = lambda part, whole, start: ((part or 0) + PRIOR_WEIGHT * start) / ((whole or 0) + PRIOR_WEIGHT)
        prior = smoothed(found.good, found.texts, PRIOR_GOOD)
        right = {c: {n: smoothed(found[f"{n}_{c}_right"], found[f"{n}_{c}_votes"], start) for n in RULES} for c, start in PRIOR_RIGHT.items()}
        right["bad"] = {n: max(r, 1 - right["good"][n]) for n, r in right["bad"].items()}
    return prior, right


def rule_verdicts(documents: DataFrame) -> DataFrame:
    """Judge every document by its rules.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over a fifth of them in repeated five-word windows),
    kept, and quality, the posterior probability of being good. Null and empty texts have
    no words and fail the base test. Repeated rows each get their own row; other columns
    are ignored; an empty table gives an empty result.
    """
    votes = kept(voted(measured_texts(documents)), "rule-votes")
    quality = quality_probability(*fitted(votes))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return votes.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"),
    )
