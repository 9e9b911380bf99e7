"""Languages of documents that may mix several.

A text is taken as words drawn from a mixture of languages. Each language has a model of character
n-grams, expectation-maximisation finds the proportions that explain the words best, and a language
joins the set only when the likelihood gained outweighs a penalty for one more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.sampling import held_out, labelled_sample
from adledger.llm.storage import staged, table
from adledger.llm.texthash import chunks

GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
PER_LANGUAGE = 4_000
ROUNDS = 12
UNKNOWN = "und"

#: Letters keep their code point; everything else is 0 and ends a word.
_LETTERS = np.zeros(0x110000, np.uint32)
_LETTERS[[i for i in range(0x110000) if not 0xD800 <= i < 0xE000 and chr(i).isalpha()]] = 1
_LETTERS *= np.arange(0x110000, dtype=np.uint32)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the lower-cased texts with 0 between words, and where each text starts."""
    parts = [t.lower() for t in texts]
    joined = "\0" + "\0".join(parts) + "\0"
    codes = _LETTERS[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    return codes, np.concatenate([[1], 1 + np.cumsum([len(p) + 1 for p in parts])])


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams that end at each letter, one array for each length."""
    out, running = [], codes * np.uint32(0x9E3779B1)
    for n in range(2, max(GRAMS) + 1):
        earlier = np.zeros_like(codes)
        earlier[n - 1:] = codes[:1 - n]
        running = (running ^ (earlier + np.uint32(n))) * np.uint32(0x85EBCA6B)
        if n in GRAMS:
            out.append((running ^ (running >> np.uint32(15))) % np.uint32(BUCKETS))
    return out


def fit_languages(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names, and log probabilities of each n-gram bucket: [length, bucket, language]."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = np.zeros(len(GRAMS) * BUCKETS, np.int64)
                texts = part["text"].tolist()
                for low, high in chunks(texts):
                    codes, _ = letter_codes(texts[low:high])
                    for i, at in enumerate(grams(codes)):
                        total += np.bincount(at[codes > 0] + i * BUCKETS, minlength=len(total))
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": seen, "times": total[seen]})

    rows = (sample.mapInPandas(count, "lang string, gram int, times long")
            .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), len(GRAMS) * BUCKETS))
    counts[rows["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int),
           rows["gram"].to_numpy(int)] = rows["times"]
    counts = counts.reshape(len(names), len(GRAMS), BUCKETS) + 0.05
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return names, np.ascontiguousarray(logs.transpose(1, 2, 0), np.float32)


def word_likelihoods(texts: list[str], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of every word under each language, and the number of words in each text."""
    codes, starts = letter_codes(texts)
    inside = codes > 0
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    counts = np.diff(np.searchsorted(first, starts))
    if not len(first):
        return np.zeros((0, logs.shape[2]), np.float32), counts
    place = np.flatnonzero(inside)
    each = sum(table[at[place]] for table, at in zip(logs, grams(codes))) / len(GRAMS)
    return np.add.reduceat(each, np.searchsorted(place, first), axis=0), counts


def mixtures(words: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Proportions of the languages in each text; texts without words get zeros.

    Starts from the best single language and adds the one that raises the likelihood most, as long
    as the gain is over ``penalty`` times the logarithm of the number of words. All texts move on
    together; those that gain nothing more stand still.
    """
    texts, langs = len(counts), words.shape[1]
    out = np.zeros((texts, langs))
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    size = counts[full]
    begin = np.cumsum(size) - size
    top = words.max(1, keepdims=True)
    odds = np.exp(np.maximum(words - top, -30.0), dtype=np.float64)
    alone = np.add.reduceat(np.log(odds), begin, axis=0)
    chosen = np.zeros((len(full), langs), bool)
    chosen[np.arange(len(full)), alone.argmax(1)] = True
    share, reached = chosen.astype(float), alone.max(1)
    live = np.arange(len(full))
    for _ in range(langs - 1):
        owner = np.repeat(np.arange(len(live)), size[live])
        rows = np.repeat(begin[live] - (np.cumsum(size[live]) - size[live]), size[live])
        part = odds[rows + np.arange(len(owner))]
        edges = np.cumsum(size[live]) - size[live]
        mixed = (part * share[live][owner]).sum(1, keepdims=True)
        pull = np.add.reduceat(part / mixed, edges, axis=0) / size[live, None]
        added = np.where(chosen[live], 0, pull).argmax(1)
        trial = chosen[live].copy()
        trial[np.arange(len(live)), added] = True
        weights = trial / trial.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            joint = part * weights[owner]
            joint /= joint.sum(1, keepdims=True)
            weights = np.add.reduceat(joint, edges, axis=0) / size[live, None]
        gained = np.add.reduceat(np.log((part * weights[owner]).sum(1)), edges)
        better = gained - reached[live] > penalty * np.log(size[live] + 1)
        live, weights, gained, trial = live[better], weights[better], gained[better], trial[better]
        share[live], reached[live], chosen[live] = weights, gained, trial
        if not len(live):
            break
    out[full] = share
    return out


def languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score, mixture``.

    Models are fitted on at most about ``per_language`` texts of each ``lang`` value outside the
    held-out quarter. ``mixture`` maps each language of a text to its share of the words;
    ``lang_pred`` is the one with the largest share (ties: the first by name) and ``score`` that
    share. Null texts and those without letters are ``und`` with score 0. Repeated rows are each
    reported; extra columns are ignored; without labelled texts every text is ``und``.
    """
    apart = held_out(F.col("doc_id"), 4, 2)
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(~apart)
    sample = staged(labelled_sample(known.select("doc_id", "lang", "text"), "lang", per_language)
                    .select("lang", "text"), "language_sample")
    names, logs = fit_languages(sample)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for low, high in chunks(texts):
                part = batch.iloc[low:high]
                shares = np.zeros((len(part), 1))
                if names:
                    shares = mixtures(*word_likelihoods(texts[low:high], logs))
                best, score = shares.argmax(1), shares.max(1)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "held_out": part["held_out"],
                    "lang_pred": [names[i] if s > 0 else UNKNOWN for i, s in zip(best, score)],
                    "score": np.minimum(score, 1.0),
                    "mixture": [{names[i]: float(row[i]) for i in np.flatnonzero(row)}
                                for row in shares]})

    return docs.select("doc_id", apart.alias("held_out"), "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double, "
                 "mixture map<string,double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every row of the ``documents`` table."""
    return languages(table(spark, folder, "documents"))
