"""Quality rules as a short-circuit cascade.

Each rule looks at one whole text and may reject it. A task first runs every
rule on a sample of its own texts, notes how long each takes and how many
texts each rejects, and then orders the rules by rejections per second: cheap
rules that reject much run first, and a rejected text skips the rest. The
order changes the cost only, never the verdict, so tasks may order
differently.

Defined results: a null or empty text has no words and is rejected; rows that
repeat are judged alike; other columns are never read.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Texts of a task on which every rule runs, to measure cost and selectivity.
SAMPLE_TEXTS = 200


class TextStats:
    """Figures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        """Characters of the lines that occur earlier in the text."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside word windows that occur at least twice in the text."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            return 0
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        covered = np.zeros(len(words), bool)
        for i in range(WINDOW):
            covered[i : i + n] |= repeated
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextStats], bool]


def _too_short(t: TextStats) -> bool:
    return len(t.words) < MIN_WORDS


def _repeats_itself(t: TextStats) -> bool:
    return 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * len(t.words)


def _many_symbols(t: TextStats) -> bool:
    return 10 * t.n_symbols > len(t.words)


def _odd_word_length(t: TextStats) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


def _repeated_lines(t: TextStats) -> bool:
    # By characters, so that a short line said twice can't reject a long text.
    return 10 * t.dup_line_chars > 3 * sum(map(len, t.lines))


def _shouting(t: TextStats) -> bool:
    return 5 * t.text.count("!") > len(t.words)


BASE_RULES = (Rule("too_short", _too_short), Rule("repeats_itself", _repeats_itself))
RULES = (
    *BASE_RULES,
    Rule("many_symbols", _many_symbols),
    Rule("odd_word_length", _odd_word_length),
    Rule("repeated_lines", _repeated_lines),
    Rule("shouting", _shouting),
)


class Cascade:
    """Rules in an order learned from the first texts that a task sees."""

    def __init__(self, rules: Iterable[Rule] = RULES, sample_texts: int = SAMPLE_TEXTS):
        self.rules = list(rules)
        self.sample_texts = sample_texts
        self.seen = 0
        self.seconds = dict.fromkeys(self.rules, 0.0)
        self.rejected = dict.fromkeys(self.rules, 0)

    def keeps(self, stats: TextStats) -> bool:
        if self.seen < self.sample_texts:
            return self._measure(stats)
        return not any(rule.rejects(stats) for rule in self.rules)

    def _measure(self, stats: TextStats) -> bool:
        kept = True
        for rule in self.rules:
            fresh = TextStats(stats.text)  # shared figures would hide what a rule costs alone
            began = time.perf_counter()
            no = rule.rejects(fresh)
            self.seconds[rule] += time.perf_counter() - began
            self.rejected[rule] += no
            kept = kept and not no
        self.seen += 1
        if self.seen == self.sample_texts:
            self.rules.sort(key=lambda r: self.rejected[r] / max(self.seconds[r], 1e-9), reverse=True)
        return kept


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its figures, whether a base rule fails, and the verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade()
        for batch in batches:
            figures, failed, kept = [], [], []
            for text in batch.column("text"):
                t = TextStats(text.as_py())
                failed.append(any(rule.rejects(t) for rule in BASE_RULES))
                kept.append(not failed[-1] and cascade.keeps(t))
                figures.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words))
            columns = np.array(figures, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                ["doc_id", *names, "base_failed", "kept"],
            )

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in names), "base_failed boolean", "kept boolean"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(report, schema)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade()
        for batch in batches:
            yield batch.filter(pa.array([cascade.keeps(TextStats(t.as_py())) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
