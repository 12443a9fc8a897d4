"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over characters.  The
models share sorted arrays of n-gram hashes, with one column of
log-probabilities for each language, so that one binary search scores a
character in all of them.  A text's language is the one with the lowest
cross-entropy per character; a text that no model expects is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4  # characters in the longest n-gram, of 8 bits each
# Labelled documents that the models are fitted on, about so many for each language.
FIT_DOCUMENTS = 3000
# One labelled document in so many sets the limit of rejection and fits nothing.
CALIBRATE_EVERY = 5
# A text is rejected beyond this many times the cross-entropy that this share of
# the calibration texts of its length stays within.
MARGIN = 1.3
USUAL = 0.95
# At least so many nats beyond it are allowed: among near copies the texts seem
# more predictable than a new one in the same language is.
LEAST_ROOM = 0.5
# Lengths with fewer calibration texts share the limit of the next shorter ones.
MIN_CALIBRATION = 20
BLOCK = 1 << 20  # characters scored at once
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """8-bit hash of every letter; 0 for characters that are none."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, len(points))
    return np.where(letter, 1 + points % 255, 0).astype(np.uint8)


def encode(text: str) -> np.ndarray:
    """Hashed lower-case letters, with one 0 before, between and after words."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    ids = np.concatenate([[0], _letters()[raw], [0]]).astype(np.uint8)
    keep = np.ones(len(ids), bool)
    keep[1:] = (ids[1:] != 0) | (ids[:-1] != 0)
    return ids[keep]


def _grams(ids: np.ndarray) -> np.ndarray:
    """The hash of each character with the three before it; zeros precede the text."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint8), ids]).astype(np.uint32)
    n = len(ids)
    out = np.zeros(n, np.uint32)
    for k in range(ORDER):
        out = (out << np.uint32(8)) | padded[k : k + n]
    return out


@dataclass
class LanguageModels:
    """Tables by n-gram length, shortest first; ``hashes`` are sorted.

    ``scores[k]`` has each n-gram's log-probability and ``backoff[k]`` what is
    added when the n-gram is unknown and a shorter one is used.
    """

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limits: np.ndarray | None = None  # by the binary logarithm of the number of characters

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of all characters together in each language."""
        total = np.zeros(len(self.languages))
        for k in range(ORDER - 1, -1, -1):
            keys = grams & np.uint32(0xFFFFFFFF >> (8 * (ORDER - 1 - k)))
            at = np.searchsorted(self.hashes[k][:-1], keys)
            known = self.hashes[k][at] == keys
            total += self.scores[k][at[known]].sum(0, dtype=float)
            grams = grams[~known]
            if not len(grams):
                break
            if k:
                keys = keys[~known] >> np.uint32(8)
                at = np.searchsorted(self.contexts[k][:-1], keys)
                total += self.backoff[k][at[self.contexts[k][at] == keys]].sum(0, dtype=float)
            else:
                total -= len(grams) * np.log(256)
        return total

    def entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character in each language, and the number of characters.

        A text of over ``BLOCK`` characters is scored in blocks of that size.
        """
        total, n = np.zeros(len(self.languages)), 0
        if not self.languages:
            return total, 0
        for i in range(0, len(text), BLOCK):
            ids = encode(text[i : i + BLOCK])
            if ids.any():
                total -= self.score(_grams(ids)[1:])
                n += len(ids) - 1
        return total / max(n, 1), n

    def rejects(self, entropy: float, n: int) -> bool:
        return self.limits is not None and entropy > self.limits[min(n.bit_length(), len(self.limits) - 1)]


def _count(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each 4-gram occurs in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py())
                texts.setdefault(lang, []).append(_grams(ids)[1:])
            for lang, grams in texts.items():
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )


def _kneser_ney(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Fit the models to the counts of 4-grams.

    Shorter n-grams count the distinct characters seen before them.  The
    discount of each length comes from how many n-grams occur once and twice.
    """
    hashes: list[np.ndarray] = []
    scores: list[np.ndarray] = []
    contexts: list[np.ndarray] = [np.zeros(1, np.uint32)]
    backoff: list[np.ndarray] = [np.zeros((1, len(languages)), np.float32)]
    counts = []  # by length, shortest first: n-grams and their counts in each language
    for k in range(ORDER, 0, -1):
        keys, at = np.unique(gram, return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        np.add.at(table, (at, lang), n)
        counts.insert(0, (keys.astype(np.uint32), table))
        pairs = np.unique(np.stack([lang, gram]), axis=1)
        lang, gram = pairs[0], pairs[1] & ((1 << (8 * (k - 1))) - 1)
        n = np.ones(len(gram))
    for k, (keys, table) in enumerate(counts):
        once, twice = (table == 1).sum(0), (table == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        before, at = np.unique(keys >> np.uint32(8), return_inverse=True) if k else (np.zeros(1), np.zeros(len(keys), int))
        total = np.zeros((len(before), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        spare = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if k:
            lower = np.exp(scores[k - 1][np.searchsorted(hashes[k - 1], keys & np.uint32((1 << (8 * k)) - 1))])
            context = (keys >> np.uint32(8)).astype(np.uint32)
            contexts.append(np.unique(context))
            backoff.append(np.log(spare).astype(np.float32))
        else:
            lower = 1 / 256
        shared = np.maximum(table - discount, 0) / np.maximum(total[at], 1) + spare[at] * lower
        hashes.append(keys)
        scores.append(np.log(shared).astype(np.float32))
    return LanguageModels(languages, hashes, scores, contexts, backoff)


def fit(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModels:
    """Learn from the rows of (doc_id, text, lang) that have a language and a text.

    About ``fit_documents`` rows of each language are used, chosen by a hash of
    the text, so the counts that reach the driver don't grow with the corpus.
    Some of them only set the limit of rejection.  Without any such row the
    models know no language, and every text is ``und``.
    """
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModels([], [], [], [], [])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, fit_documents / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rows = rows.where(draw < share[F.col("lang")])
    aside = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(CALIBRATE_EVERY)) == 0
    languages = sorted(sizes)
    counts = _count(rows.where(~aside)).toPandas()
    if counts.empty:
        counts = _count(rows).toPandas()
    code = counts["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)
    models = _kneser_ney(languages, code, counts["gram"].to_numpy(), counts["n"].to_numpy(float))
    # Beginnings of the texts stand for shorter texts, so that every length has its limit.
    cuts = F.expr("explode(concat(array(text), transform(sequence(0, 20), i -> if(length(text) > 1 << i, left(text, 1 << i), NULL))))")
    seen = (
        predict(rows.where(aside).select(F.lit(0).alias("doc_id"), cuts.alias("text")), models)
        .where("characters > 0")
        .groupBy(F.expr("length(bin(characters))").alias("size"))
        .agg(F.count("*").alias("n"), F.percentile("entropy", F.lit(USUAL)).alias("usual"))
        .orderBy("size")
        .collect()
    )
    if seen:
        enough = [r for r in seen if r["n"] >= MIN_CALIBRATION] or [max(seen, key=lambda r: r["n"])]
        limit = lambda usual: max(usual * MARGIN, usual + LEAST_ROOM)
        models.limits = np.full(64, limit(enough[0]["usual"]))
        for r in enough:
            models.limits[r["size"] :] = limit(r["usual"])
    return models


def predict(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, rejected, entropy, characters) of each row's whole text.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    The score is the best language's share of belief, from 0 to 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                entropy, n = models.entropy(text.as_py() or "")
                if not n:
                    rows.append((UNKNOWN, 0.0, True, None, 0))
                    continue
                best = int(np.argmin(entropy))
                # Characters depend on each other, so long texts don't add belief for ever.
                belief = np.exp((entropy[best] - entropy) * min(n, 50))
                low = float(entropy[best])
                rows.append((models.languages[best], float(1 / belief.sum()), models.rejects(low, n), low, n))
            kinds = [pa.string(), pa.float64(), pa.bool_(), pa.float64(), pa.int64()]
            found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", "lang_pred", "score", "rejected", "entropy", "characters"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, rejected boolean, entropy double, characters long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_known(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in a language that the models know."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models.entropy(text.as_py() or "") for text in batch.column(at)]
            yield batch.filter(pa.array([n > 0 and not models.rejects(e.min(), n) for e, n in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
