"""Quality rules for documents, applied as a cascade that tries the best-paying rule first."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.columns import let

SPACES = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"
BLOCK = r"(?:[^ \t-\r]++[ \t-\r]*+){1,1000}+"
WINDOW = 3

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document, told from its measures; NULL does not reject.

    ``steps`` tells from the measures about how many words or characters the rule has to go
    through in a document that is already split into words.
    """

    name: str
    rejects: Callable[[Measures], Column]
    steps: Callable[[Measures], Column]


def _characters(m: Measures) -> Column:
    return m["word_chars"] + m["n_words"]


def _sorting(m: Measures) -> Column:
    return 10 * m["n_words"] * F.log2(m["n_words"] + 2)


#: Junk text by its surface: too short, repetitive, full of symbols, or shouted.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50, lambda m: F.lit(1)),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"], _sorting),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"], _characters),
    Rule("symbols", lambda m: 3 * m["n_symbols"] > m["n_words"], _characters),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"], _characters),
)


def word_hashes(text: Column) -> Column:
    """A hash of each word, that is each run of characters other than ASCII white space; none for NULL.

    The text is first cut into blocks of words, so that the words of a long text are never all
    in memory as strings, which take many times the text's size.
    """
    blocks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(BLOCK), F.lit(0))
    return F.flatten(F.transform(blocks, lambda block: F.transform(F.regexp_extract_all(block, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))))


def _repeated_words(hashes: Column) -> Column:
    """How many words stand in a three-word window that the text holds at least twice.

    A window becomes one number, its place below and a hash in the bits above, so that a text
    of many million words fits in memory; after sorting, equal hashes are neighbours. Those
    windows are sorted again by another hash. Only windows that have a neighbour both times
    count, which in a text of ten million words happens to different ones less than once in
    ten thousand such texts.
    """
    count = F.size(hashes) - (WINDOW - 1)

    def places(bits: Column, mask: Column) -> Column:
        def keyed(place: Column, seed: int) -> Column:
            window = F.xxhash64(F.lit(seed), *(F.get(hashes, place + k) for k in range(WINDOW)))
            return F.call_function("shiftleft", window, bits).bitwiseOR(place.cast("long"))

        def place_of(key: Column) -> Column:
            return key.bitwiseAND(mask).cast("int")

        def with_twin(keys: Column) -> Column:
            def same_hash(key: Column, other: Column) -> Column:
                return F.coalesce(key.bitwiseXOR(other).between(0, mask), F.lit(False))

            return let(F.sort_array(keys), lambda s: F.filter(s, lambda key, i: same_hash(key, F.get(s, i - 1)) | same_hash(key, F.get(s, i + 1))))

        once = with_twin(F.transform(F.slice(hashes, 1, count), lambda _, i: keyed(i, 1)))
        twice = with_twin(F.transform(once, lambda key: keyed(place_of(key), 2)))
        return F.sort_array(F.transform(twice, place_of))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    def counted(bits: Column) -> Column:
        return let(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, lambda mask: let(places(bits, mask), covered))

    return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(let(F.length(F.bin(count)), counted))


def measures(text: Column, hashes: Column) -> dict[str, Column]:
    """What the rules look at, each as an expression over the whole text (NULL: empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` (words in repeated three-word windows) and
    ``n_capitals`` (upper-case letters). All are longs. ``hashes`` holds ``word_hashes(text)``.
    """

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(hashes).cast("long"),
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(text) - without(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(hashes),
        "n_capitals": (F.length(text) - without(r"\p{Lu}")).cast("long"),
    }


def measured(docs: DataFrame, text: str, *kept: str) -> DataFrame:
    """The columns ``kept`` and all measures of each text, which is split into words once.

    What is known of the words never becomes a column of its own: for a long text, writing it
    to a row would take more memory than all measures.
    """
    found = let(word_hashes(F.col(text)), lambda hashes: F.struct(*(m.alias(name) for name, m in measures(F.col(text), hashes).items())))
    return docs.select(*kept, found.alias("_measures")).select(*kept, "_measures.*")


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejected documents per step of work, best first, as counted on a sample.

    The sample is the first ``sample_rows`` documents, which Spark takes from as few files as
    it can; only their verdicts and steps reach the driver. It decides the order alone: a
    document is kept if no rule rejects it, which no order changes. The same table gives the
    same order. Rules that reject nothing come last, cheapest first.
    """
    found = measured(docs, text)
    by_name = {name: F.col(name) for name in found.columns}
    each = [F.coalesce(rule.rejects(by_name), F.lit(False)).cast("int") for rule in rules]
    each += [rule.steps(by_name).cast("double") for rule in rules]
    rows = found.select(*(column.alias(f"_{i}") for i, column in enumerate(each))).take(sample_rows)
    totals = [sum(row[i] for row in rows) for i in range(len(each))]
    scored = [(-hits / max(steps, 1.0), steps, rule.name, rule) for hits, steps, rule in zip(totals, totals[len(rules) :], rules, strict=False)]
    return [rule for *_, rule in sorted(scored, key=lambda s: s[:3])]


def first_rejection(rules: Sequence[Rule], found: Measures) -> Column:
    """The name of the first rule that rejects, NULL if none does.

    Spark evaluates the branches in turn, so what a later rule measures is only computed
    for documents that passed the earlier ones.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(found), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged.

    A NULL or empty text has no words and is rejected by the word rule. Repeated rows get
    the same verdict each; an empty table stays empty. No rows are shuffled, and each text
    is split into words once for all rules.
    """
    ordered = order_rules(docs, rules, text)
    return docs.where(let(word_hashes(F.col(text)), lambda hashes: first_rejection(ordered, measures(F.col(text), hashes))).isNull())


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Every document's id with all measures, ``rejected_by`` (NULL if kept) and ``kept``.

    The measures are reported for every document, so each is computed once and the cascade
    reads them; ``keep_good_documents`` is the form that saves work.
    """
    ordered = order_rules(docs, rules, text)
    found = measured(docs, text, "doc_id")
    by_name = {name: F.col(name) for name in found.columns}
    return found.withColumn("rejected_by", first_rejection(ordered, by_name)).withColumn("kept", F.col("rejected_by").isNull())
