"""Toxicity of documents whose insults may be disguised.

Writers hide words with digits and symbols for letters (``1d10t``), with separators (``i.d i o t``)
and with repetition (``idiooot``). Each suspicious token becomes a lattice of the letters it may
stand for, and Viterbi search takes the path that a character language model of the whole corpus
finds likeliest. The restored words are then held against stems learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.sampling import held_out, labelled_sample
from adledger.llm.storage import staged, table

SYMBOLS = 64
PER_LABEL = 10_000
THRESHOLD = 0.7
CACHED_TOKENS = 300_000

#: Letters that a digit or symbol may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SUBSTITUTED, DELETED, SPLIT, REPEATED, DOUBLED = 1.0, 3.0, 4.0, 0.5, 1.5

#: Punctuation around a token; symbols that may be letters are left to the search.
_EDGE = re.compile(r"(?:[^\w$@!|+€£]|_)*+")
_ODD = re.compile(r"[\W\d_]|(.)\1\1")
#: Amounts, dates and other plain numbers, which are no disguise.
_NUMBER = re.compile(r"[+$€£]?\d+(?:[^\w@$!|+€£]+\d+)*[+$€£!]*")
_PART = r"[^\s.,*~'/_-]{1,2}(?:[.,*~'/_-]+[^\s.,*~'/_-]{1,2})*+[.,*~'/_-]*+"
#: Neighbouring fragments of one or two characters, over line ends too.
_SPACED = re.compile(rf"(?<!\S){_PART}(?:\s+{_PART}(?!\S))+")


def _core(token: str) -> str:
    """The token without punctuation around it; each end is read once, however long it is."""
    rest = token[_EDGE.match(token).end():]
    return rest[:len(rest) - _EDGE.match(rest[::-1]).end()]


def _codes() -> np.ndarray:
    """A symbol from 1 to 63 for each letter, and 0 for everything between words."""
    out = np.zeros(0x110000, np.uint8)
    for point in range(0x3000):
        if chr(point).isalpha():
            out[point] = point - 96 if 97 <= point <= 122 else 27 + point % 37
    out[0x3000:] = 27 + np.arange(0x3000, len(out)) % 37
    return out


_CODES = _codes()


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter trigrams, word ends included, over all texts.

    Every task sends at most one row for each trigram, so the result is bounded by the alphabet.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
                codes = np.zeros(len(points) + 2, np.int32)
                codes[1:-1] = _CODES[points]
                at = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
                if len(at) > SYMBOLS ** 3 // 8:
                    total += np.bincount(at, minlength=len(total))
                else:
                    np.add.at(total, at, 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "times": total[seen]})

    rows = (docs.where("text is not null").select("text")
            .mapInPandas(count, "trigram long, times long")
            .groupBy("trigram").agg(F.sum("times").alias("times")).collect())
    out = np.zeros(SYMBOLS ** 3, np.int64)
    for trigram, times in rows:
        out[trigram] = times
    return out


def surprise(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of each symbol after two others, backed off to one and none."""
    cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    one = (cube.sum((0, 1)) + 1) / (cube.sum() + SYMBOLS)
    pair = cube.sum(0)
    two = (pair + 10 * one) / (pair.sum(1, keepdims=True) + 10)
    three = (cube + 10 * two[None]) / (cube.sum(2, keepdims=True) + 10)
    return -np.log(three)


def _options(token: str) -> list[list[tuple[str, float]]]:
    """For each run of one character: the letters it may stand for, each with its cost."""
    lattice = []
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        char, length = run[1], run.end() - run.start()
        if char.isalpha():
            found = [(char, REPEATED if length > 1 else 0.0)]
            if length > 1:
                found.append((char * 2, 0.0 if length == 2 else DOUBLED))
        else:
            found = [(x * n, SUBSTITUTED + n - 1) for x in STANDS_FOR.get(char, "")
                     for n in range(1, min(length, 2) + 1)]
            closing = char == "!" and run.end() == len(token)
            found += [("", SUBSTITUTED if closing else DELETED if found else 0.5), (" ", SPLIT)]
        lattice.append(found)
    return lattice


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised token, by Viterbi search over letter pairs."""
    paths = {(0, 0): (0.0, None, "")}
    for options in [*_options(token), [(" ", 0.0)]]:
        after: dict = {}
        for (a, b), path in paths.items():
            for piece, cost in options:
                cost, c, d = cost + path[0], a, b
                for char in piece:
                    code = int(_CODES[ord(char)])
                    if code or d:
                        cost += model[c, d, code]
                    c, d = d, code
                if (c, d) not in after or cost < after[c, d][0]:
                    after[c, d] = (cost, path, piece)
        paths = after
    best, pieces = min(paths.values(), key=lambda p: p[0]), []
    while best:
        pieces.append(best[2])
        best = best[1]
    return "".join(reversed(pieces)).strip()


def spelled_out(stretch: str) -> set[str]:
    """What may be one word among short fragments, of which two or more are lone characters.

    Short words can stand before and after a spelled-out one, so it is also read without them.
    """
    parts = stretch.split()
    lone = [i for i, x in enumerate(parts) if len(x) != 2]
    if len(lone) < 2:
        return set()
    return {" ".join(parts), " ".join(parts[lone[0]:]), " ".join(parts[:lone[-1] + 1]),
            " ".join(parts[lone[0]:lone[-1] + 1])}


class Words(dict):
    """Restored words of each token, as a tuple; tokens seen before are looked up.

    When full, it starts anew and takes tokens that return from the ``older`` words.
    """

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model
        self.older: dict[str, tuple[str, ...]] = {}

    def __missing__(self, token: str) -> tuple[str, ...]:
        if token in self.older:
            self[token] = found = self.older[token]
            return found
        core = _core(token)
        if _ODD.search(core) and not _NUMBER.fullmatch(core):
            core = restore(core, self.model)
        self[token] = found = tuple(core.split())
        return found

    def of(self, text: str) -> list[tuple[str, ...]]:
        """The words of every token of a text, with spelled-out words joined."""
        if len(self) > CACHED_TOKENS:
            self.older = dict(self)
            self.clear()
        text = text.lower()
        found = [self[x] for x in text.split()]
        return found + [self[x] for part in _SPACED.finditer(text) for x in spelled_out(part[0])]


def stems(words: set[str], shortest: int = 3, longest: int = 8) -> Counter:
    """How many distinct words start with each stem; ``$`` closes a whole word."""
    return Counter(x for w in words if len(w) >= shortest for x in
                   {*(w[:n] for n in range(shortest, min(len(w), longest) + 1)), w + "$"})


@dataclass(frozen=True)
class Rules:
    """Stems that mark toxic texts: ``(stem, distinct words needed) -> share of toxic texts``."""

    found: dict[tuple[str, int], float]
    otherwise: float

    def score(self, counts: Counter) -> float:
        return max([p for (stem, n), p in self.found.items() if counts[stem] >= n],
                   default=self.otherwise)


def fit_rules(sample: DataFrame, model: np.ndarray, candidates: int = 4_000) -> Rules:
    """Learn stems from ``text, toxic`` rows of a bounded sample.

    Stems commoner in toxic texts are counted with Spark; the best ``candidates`` then compete for
    the toxic texts that no earlier rule explains (sequential covering by information gain), so
    words that merely stand beside an insult in many copies of one text add nothing.
    """
    levels = 3

    def features(text: str, words: Words) -> set[tuple[str, int]]:
        counted = stems({w for found in words.of(text) for w in found})
        return {(s, n) for s, c in counted.items() for n in range(1, min(c, levels) + 1)}

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(model)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low:low + 1000]
                total = {0: Counter(), 1: Counter()}
                for text, toxic in zip(part["text"], part["toxic"]):
                    total[toxic].update(features(text, words))
                wanted = list({*total[0], *total[1]})
                if wanted:
                    yield pd.DataFrame({
                        "stem": [s for s, _ in wanted], "level": [n for _, n in wanted],
                        "clean": [total[0][x] for x in wanted], "bad": [total[1][x] for x in wanted]})

    held = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, bad = held.get(0, 0), held.get(1, 0)
    prior = (bad + 0.5) / (clean + bad + 1)
    if not clean or not bad:
        return Rules({}, prior)
    counted = (sample.mapInPandas(tally, "stem string, level int, clean long, bad long")
               .groupBy("stem", "level").agg(F.sum("clean").alias("clean"),
                                             F.sum("bad").alias("bad")))
    purity = F.col("bad") / (F.col("bad") + F.col("clean") + 1)
    kept = (counted.where((F.col("bad") >= 3) & (purity > max(0.3, 2 * prior)))
            .orderBy(F.desc(F.col("bad") * purity), F.desc(F.length("stem")), "stem", "level")
            .limit(candidates).collect())
    place = {(r["stem"], r["level"]): i for i, r in enumerate(kept)}

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(model)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "rules": [
                [place[x] for x in features(t, words) if x in place] for t in batch["text"]]})

    rows = sample.mapInPandas(matches, "toxic int, rules array<int>").where(
        "size(rules) > 0").collect()
    return _covering(rows, [(r["stem"], r["level"]) for r in kept], clean, bad)


def _covering(rows: list, names: list[tuple[str, int]], clean: int, bad: int) -> Rules:
    """Take the rule with the largest gain, drop what it matches, and repeat."""
    doc = np.repeat(np.arange(len(rows)), [len(r["rules"]) for r in rows])
    rule = np.array([x for r in rows for x in r["rules"]], np.int64)
    toxic = np.array([r["toxic"] for r in rows], bool)
    whole_bad = np.bincount(rule[toxic[doc]], minlength=len(names))
    whole_clean = np.bincount(rule[~toxic[doc]], minlength=len(names))
    open_, out = np.ones(len(rows), bool), {}
    while len(names):
        live = open_[doc]
        p = np.bincount(rule[live & toxic[doc]], minlength=len(names))
        n = np.bincount(rule[live & ~toxic[doc]], minlength=len(names))
        gain = p * (np.log((p + 0.1) / (p + n + 1)) - np.log(bad / (bad + clean)))
        best = int(np.argmax(np.where((p >= 3) & (p > 2 * n), gain, 0)))
        if p[best] < 3 or p[best] <= 2 * n[best]:
            break
        out[names[best]] = float((whole_bad[best] + 0.5) / (whole_bad[best] + whole_clean[best] + 1))
        open_[doc[rule == best]] = False
    left_bad = bad - int((toxic & ~open_).sum())
    left = left_bad + clean - int((~toxic & ~open_).sum())
    return Rules(out, min(0.5, (left_bad + 0.5) / (left + 1)))


def _scorer(rules: Rules, model: np.ndarray) -> Callable[[list], list[float]]:
    """A function from texts to scores, made once in every task."""
    wanted = {stem for stem, _ in rules.found}
    lengths = sorted({len(s) for s in wanted if not s.endswith("$")})

    class Marks(Words):
        """Keeps the marked words of a token only, as most have none."""

        def __missing__(self, token: str) -> tuple[str, ...]:
            words = super().__missing__(token)
            self[token] = found = tuple(w for w in words if w + "$" in wanted or any(
                w[:n] in wanted for n in lengths))
            return found

    marks = Marks(model)

    def score(texts: list) -> list[float]:
        out = []
        for text in texts:
            hits = {w for found in marks.of(text or "") if found for w in found}
            out.append(rules.score(stems(hits)) if hits else rules.otherwise)
        return out

    return score


def learned(docs: DataFrame, labels: DataFrame,
            per_label: int = PER_LABEL) -> tuple[Rules, np.ndarray]:
    """Rules from labelled texts outside the held-out third, and the language model of all texts."""
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .where(~held_out(F.col("doc_id"), 3, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = labelled_sample(known, "toxic", per_label)
    sample = staged(docs.where("text is not null").select("doc_id", "text")
                    .join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic").repartition(32), "toxicity_sample")
    model = surprise(trigram_counts(docs))
    return fit_rules(sample, model), model


def without_toxic(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """The rows of ``docs`` whose text scores under 0.7, with all their columns as they are."""
    rules, model = learned(docs, labels, per_label)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(rules, model)
        for batch in batches:
            scores = score(batch.column("text").to_pylist())
            yield batch.filter(pa.array([x < THRESHOLD for x in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``labels`` gives ``doc_id, toxic`` (0 or 1; others are passed over). Documents of the held-out
    third and at most about ``per_label`` others of each label take part in fitting; the language
    model is counted over all texts. ``predicted`` is 1 from a score of 0.7. Null, empty and
    wordless texts get the score of texts without any sign. Repeated rows are scored each; extra
    columns are ignored; an empty table gives no rows.
    """
    rules, model = learned(docs, labels, per_label)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(rules, model)
        for batch in batches:
            scores = np.array(score(batch.column("text").to_pylist()), np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"),
                        held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text")
            .mapInArrow(predict, "doc_id long, held_out boolean, score double, predicted int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table."""
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
