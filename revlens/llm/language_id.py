"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, one binary classifier over hashed
byte trigrams tells the languages with a 1 from those with a 0. A text gets the language
whose codeword costs the least under the classifiers' answers, each weighted by how well
its classifier separates the languages; a near tie is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BUCKETS = 1 << 16
_PIECE = 1 << 20  # bytes of one text worked on at a time
# Lower-case ASCII letters and bytes of longer UTF-8 characters stay, all else is a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the trigrams of the whole text, piece by piece; runs of spaces count nothing."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    for start in range(0, len(data) - 2, _PIECE):
        b = data[start: start + _PIECE + 2].astype(np.uint32)
        code = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        code = code[(b[1:-1] != 32) | (b[:-2] != 32) & (b[2:] != 32)]
        yield (code * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """n codewords of -1 and 1, as columns that differ from each other and each other's inverse.

    Up to five languages get every such column; more get those of a seeded draw that keeps
    the closest two codewords furthest apart.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        bits = [c for c in product((-1, 1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(bits, float).T
    rng, best, gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        words = rng.choice((-1.0, 1.0), (n, 4 * int(np.ceil(np.log2(n))) + 3))
        same = words @ words.T - np.eye(n) * 1e9
        if (np.abs(words.sum(0)) < n).all() and -same.max() > gap or best is None:
            best, gap = words, -same.max()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Trigram weights of each bit's classifier, codewords, and each bit's scale and weight."""

    languages: tuple[str, ...]
    weights: np.ndarray
    codes: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous)."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        total, count = np.zeros(self.codes.shape[1]), 0
        for grams in trigrams(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            count += len(grams)
        answer = (total / max(count, 1) - self.centre) / self.scale
        loss = (np.logaddexp(0, -4 * self.codes * answer) * self.trust).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        first = int(share.argmax())
        rival = max((s for i, s in enumerate(share) if i != first), default=0.0)
        return self.languages[first], float(share[first]), bool(rival > 0.5 * share[first])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        max_rows: int = 20_000) -> LanguageModel:
    """Fit on about `max_rows` rows of each language at most, picked by a hash of the key.

    The trigrams are counted on the executors; the driver gets one count for each language
    and trigram bucket. Rows with a null text or language are not used. Without any, the
    model knows no language and answers `und`.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = rows.groupBy(F.col(lang).alias("_lang")).count()
    sampled = (rows.join(F.broadcast(sizes), F.col(lang) == F.col("_lang"))  # one row for each language
               .filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) * F.col("count")
                       < F.lit(max_rows << 30))
               .select(F.col("_lang").alias("lang"), F.col(text).alias("text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                mine = held.setdefault(name, np.zeros(_BUCKETS, np.int64))
                for grams in trigrams(body):
                    mine += np.bincount(grams, minlength=_BUCKETS)
        for name, mine in held.items():
            at = np.flatnonzero(mine)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": mine[at]})

    counts = (sampled.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((len(languages), _BUCKETS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].astype(int)] += counts["n"].astype(float)
    table /= table.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(table[bit > 0].mean(0) / table[bit < 0].mean(0)) for bit in codes.T], 1) \
        if codes.shape[1] else np.zeros((_BUCKETS, 0))
    expected = table @ weights  # each language's mean answer to each bit
    low = np.where(codes > 0, expected, np.inf).min(0, initial=np.inf)
    high = np.where(codes < 0, expected, -np.inf).max(0, initial=-np.inf)
    gap = np.maximum((low - high) / 2, 1e-3)
    trust = np.sqrt(gap / gap.max()) if len(gap) else gap
    return LanguageModel(languages, weights.astype(np.float32), codes, (low + high) / 2, gap, trust)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add (lang_pred, score, ambiguous) from the whole text; all rows and columns stay.

    A null text, or one without letters, is `und` with score 0 and counts as ambiguous.
    Columns already named so are replaced. Each text is read on its own, without a shuffle.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.withColumn("_said", predict(F.col(text))).select(*kept, "_said.*")


def held_out(key) -> F.Column:
    """A fixed quarter of the documents that never trains a model."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2
