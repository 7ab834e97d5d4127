"""Finding and removing benchmark passages in training documents with a suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from vulnstate.llm.staging import stage

WINDOW = 10
HITS_COLUMN = "_benchmark_hits"
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_LOWER = {c: c + 32 for c in range(65, 91)}

SPANS = ArrayType(StructType().add("start", "integer").add("end", "integer"))
HITS = StructType().add("n_words", "long").add("spans", SPANS).add("items", ArrayType(LongType()))


def normal_words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8 with A-Z lower-cased; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class SuffixAutomaton:
    """A generalised suffix automaton over the words of several items.

    A state stands for word runs that end at the same places of the items. ``longest`` is
    the length of its longest run, ``link`` the state of the longest run that ends at more
    places, and ``items`` the items that hold it.
    """

    def __init__(self, items: Sequence[tuple[int | None, Sequence[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[set[int | None]] = [set() for _ in self.next]
        for item, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                up = state
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
        self._mark_short_items(items)
        # The shortest runs of at least a window that end where a state's runs do.
        self.windows = list(range(len(self.next)))
        for state in self._by_length():
            if self.longest[self.link[state]] >= window:
                self.windows[state] = self.windows[self.link[state]]

    def _by_length(self) -> list[int]:
        """All states but the first, those that others link to before them."""
        return sorted(range(1, len(self.next)), key=self.longest.__getitem__)

    def _extend(self, last: int, word: bytes) -> int:
        """The state reached from ``last`` by ``word``, made or split off where needed."""
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.longest[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _state(self, following: dict[bytes, int], longest: int, link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        short = self._state(dict(self.next[target]), self.longest[state] + 1, self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _mark_short_items(self, items: Sequence[tuple[int | None, Sequence[bytes]]]) -> None:
        """An item of fewer words than a window counts as one window: note where it ends."""
        self.short: list[list[tuple[int, int | None]]] = [[] for _ in self.next]
        for item, words in items:
            if 0 < len(words) < self.window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short[state].append((len(words), item))
        for state in self._by_length():
            self.short[state] = self.short[state] + self.short[self.link[state]]

    def hits(self, words: Sequence[bytes]) -> tuple[list[dict[str, int]], set[int | None]]:
        """Runs of ``words`` covered by windows of the items, as word positions, and those items.

        The words are streamed through the automaton, which always holds the longest run
        ending here that some item contains.
        """
        follow, link, longest, window, windows, short = self.next, self.link, self.longest, self.window, self.windows, self.short
        spans: list[dict[str, int]] = []
        found: set[int | None] = set()
        state = length = last = 0
        for at, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            reach = 0
            if length >= window:
                if windows[state] != last:
                    last = windows[state]
                    found |= self.items[last]
                reach = window
            for size, item in short[state]:
                if size <= length:
                    found.add(item)
                    reach = max(reach, size)
            if reach:
                start = at + 1 - reach
                while spans and spans[-1]["end"] >= start:
                    start = min(start, spans.pop()["start"])
                spans.append({"start": start, "end": at + 1})
        return spans, found


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int | None, str]], window: int) -> SuffixAutomaton:
    """Built once per Python worker, which runs many tasks."""
    return SuffixAutomaton([(item, normal_words(text)) for item, text in items], window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with ``HITS_COLUMN``: word count, spans of word positions hit, and the items they come from.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item; an
    item with fewer words counts as one window. Only the benchmark's texts are sent to the
    workers. A benchmark of more than ``block_chars`` characters is handled in blocks of
    about that size, one pass over the documents each, whose hits are then united.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        docs = docs.withColumn(f"_hits_{block}", _hits_of(part, window)(F.col(text)))
        if block < blocks - 1:
            docs = stage(docs, "benchmark-hits")
    names = [f"_hits_{block}" for block in range(blocks)]
    if blocks == 1:
        return docs.withColumnRenamed(names[0], HITS_COLUMN)
    hits = F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"),
        _unite(F.flatten(F.array(*(f"{n}.spans" for n in names)))).alias("spans"),
        F.array_distinct(F.flatten(F.array(*(f"{n}.items" for n in names)))).alias("items"),
    )
    return docs.withColumn(HITS_COLUMN, hits).drop(*names)


@F.pandas_udf(SPANS)
def _unite(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans as one."""
    out = []
    for each in spans:
        merged: list[dict[str, int]] = []
        for span in sorted(each, key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append({"start": span["start"], "end": span["end"]})
        out.append(merged)
    return pd.Series(out)


def _hits_of(items: DataFrame, window: int):
    """A function of a text column for one block of the benchmark, of bounded size."""
    sent = items.sparkSession.sparkContext.broadcast(tuple((r.item_id, r.text) for r in items.collect()))

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(sent.value, window)
        for texts in batches:
            rows = []
            for each in texts:
                words = normal_words(each)
                spans, found = automaton.hits(words)
                rows.append((len(words), spans, sorted(i for i in found if i is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    # Else a filter on the hits would have them found twice.
    return find.asNondeterministic()


def contamination_report(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, benchmark items found, their digest, and whether any was.

    ``items_sha256`` is the SHA-256 of the item ids, sorted as strings and joined by commas.
    NULL and empty texts have no words. Each row is judged alone, so repeated rows and
    repeated ids do no harm; items without an id count as hits but cannot be named.
    """
    n_hit = F.aggregate(f"{HITS_COLUMN}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform(f"{HITS_COLUMN}.items", lambda i: i.cast("string")))
    return benchmark_hits(docs.select("doc_id", text), benchmark, text, window).select(
        "doc_id",
        F.col(f"{HITS_COLUMN}.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(f"{HITS_COLUMN}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def cut_words(text: str, spans: Sequence[dict[str, int]]) -> str:
    """``text`` without the words at the given positions and what stands between them."""
    bounds = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : bounds[span["start"]][0]])
        at = bounds[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without the passages that benchmark items hold, columns unchanged.

    Spans of at least ``window`` words (or a whole shorter item) are cut from the text. A
    document of which such spans cover more than ``max_coverage`` of the words is dropped.
    Others, including NULL and empty texts, stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s) if len(s) else t for t, s in zip(texts, spans, strict=True)], dtype="object")

    hit = benchmark_hits(docs, benchmark, text, window).withColumn(
        "_share", F.aggregate(f"{HITS_COLUMN}.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]) / F.greatest(f"{HITS_COLUMN}.n_words", F.lit(1))
    )
    kept = hit.where(F.col("_share") <= max_coverage)
    return kept.select(*(cut(F.col(text), f"{HITS_COLUMN}.spans").alias(c) if c == text else F.col(c) for c in docs.columns))
