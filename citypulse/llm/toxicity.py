"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets, and
digits or signs that stand for letters. An Aho-Corasick automaton then finds
every lexicon entry (a whole word or the beginning of words) in one pass.
Exception phrases are matched along with it and cancel the entries inside them.
The weights found, relative to the length of the text, give the score through a
logistic curve.

Lexicon, exception phrases and curve are learned from labelled documents by
``learn_lexicon``. It uses one document of each family of copies, so that a
widely copied text doesn't make its own words toxic.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import stored

#: Labelled documents that a lexicon is learned from, at most; they are chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 40_000
#: Lexicon entries at most, the most telling first.
LEXICON_ENTRIES = 2_000
#: Lengths of word beginnings that can become entries, beside whole words.
STEMS = (4, 5, 6, 7)
#: Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(zip("абвгеёзіїјкмнопрсѕтухһαβγεηικνορτυχω", "abbreeзiijkmhonpcstyxhabyenikvoptuxw", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"}
_FOLD = str.maketrans(LOOKALIKES)
_DISGUISED = re.compile(r"(?=[^\W_]*[0-9@$!|])[^\W\d_][^\W_]*(?:[@$!|][^\W_]+)*|[0-9@$!|]+(?=[^\W\d_])[^\W_]*(?:[@$!|][^\W_]+)*")
_SUBSTITUTE = str.maketrans(SUBSTITUTES)
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> list[str]:
    """The words of a text with case, look-alike letters and substituted digits undone; numbers stay numbers."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_FOLD)
    if _HAS_SUBSTITUTE.search(text):
        text = _DISGUISED.sub(lambda m: m[0].translate(_SUBSTITUTE), text)
    return _WORD.findall(text)


_HAS_SUBSTITUTE = re.compile(r"[0-9@$!|](?=[^\W\d_])|[^\W\d_][0-9]")


@dataclass
class Lexicon:
    """Weights of whole words (``" idiot "``) and word beginnings (``" idiot"``), exception phrases, and the curve.

    ``curve`` holds the intercept and the factors of the three values that ``evidence`` returns.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, ...] = (-4.0, 40.0, 0.5, 0.5)

    def __post_init__(self):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self._automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            phrase = f" {' '.join(fold(phrase))} "
            self._automaton.add_word(phrase, (len(phrase), None))
        if len(self._automaton):
            self._automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.curve)

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """Position and weight of the strongest entry at each word that has one, without those in exception phrases."""
        if not len(self._automaton):
            return []
        found: dict[int, float] = {}
        spared = []
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                spared.append((end - length + 1, end))
            else:
                found[end - length + 1] = max(weight, found.get(end - length + 1, weight))
        return [(at, w) for at, w in found.items() if not any(a <= at < b for a, b in spared)]

    def evidence(self, words: list[str]) -> tuple[float, float, float]:
        """Weight per word, weight per root of the length, and the logarithm of the whole weight."""
        total, n = sum(w for _, w in self.hits(words)), max(len(words), 1)
        return total / n, total / n**0.5, float(np.log1p(total))

    def score(self, text: str | None) -> float:
        """0 to 1; a text without words has the score of a text without findings."""
        return float(_logistic(np.dot(self.curve, (1.0, *self.evidence(fold(text or ""))))))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _family(words: list[str]) -> int:
    """The least hash of any three words in a row: the same for most near copies."""
    return min((crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method: the intercept and a factor per column."""
    scale = np.maximum(evidence.std(axis=0), 1e-9)
    x = np.column_stack([np.ones(len(evidence)), evidence / scale])
    factors = np.zeros(x.shape[1])
    penalty = ridge * len(x) * np.diag([0.0, *np.ones(evidence.shape[1])]) + 1e-9 * np.eye(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ factors)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ factors)
        factors += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return (float(factors[0]), *(factors[1:] / scale).tolist())


def learn_lexicon(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn a lexicon from rows (doc_id, text, toxic 0/1); rows without a label are ignored.

    At most ``most`` rows are used. Without toxic or without clean rows the lexicon is empty.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    chosen = labelled.join(labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "doc_id", "left_semi")

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [fold(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "family": [_family(w) for w in words],
                                "words": [" ".join(w) for w in words]})

    texts = stored(chosen.repartition("doc_id").mapInPandas(folded, "doc_id long, toxic int, family long, words string"), "labelled")
    families = texts.groupBy("family").agg(F.min("doc_id").alias("doc_id"))
    texts = texts.join(families.select("doc_id"), "doc_id", "left_semi")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, words in zip(batch["toxic"], batch["words"], strict=True):
                seen[int(toxic > 0)].update(set(words.split()))
        yield pd.DataFrame([(w, seen[1][w], seen[0][w]) for w in {*seen[0], *seen[1]}], columns=["word", "toxic", "clean"])

    words = texts.mapInPandas(counted, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    whole = F.concat(F.lit(" "), "word", F.lit(" "))
    stems = [F.when(F.length("word") > n, F.concat(F.lit(" "), F.substring("word", 1, n))) for n in STEMS]
    entries = words.select(F.explode(F.array_compact(F.array(whole, *stems))).alias("entry"), "toxic", "clean") \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = {r["toxic"] > 0: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[False] + 1))
    sure = ratio - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))  # the lower end of what the counts allow
    telling = entries.where(F.col("toxic") >= 5).withColumn("weight", sure).where("weight > 1") \
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry").limit(LEXICON_ENTRIES).collect()
    lexicon = Lexicon({r["entry"]: r["weight"] for r in telling})
    lexicon = Lexicon(lexicon.weights, _exceptions(texts, lexicon))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.evidence(words.split()) for words in batch["words"]]
            yield pd.DataFrame(found, columns=["a", "b", "c"]).assign(toxic=(batch["toxic"] > 0).astype(float).to_numpy())

    rows = np.array(texts.mapInPandas(weighed, "a double, b double, c double, toxic double").collect())  # of at most `most` documents
    return Lexicon(lexicon.weights, lexicon.exceptions, fit_curve(rows[:, :3], rows[:, 3]))


def _exceptions(texts: DataFrame, lexicon: Lexicon, least: int = 5) -> list[str]:
    """Phrases of an entry with the word before or after it that occur in clean documents and hardly ever in toxic ones."""
    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for doc_id, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["words"], strict=True):
                words = text.split()
                starts = {p: i for i, p in enumerate(np.cumsum([0, *(len(w) + 1 for w in words)]).tolist())}
                for at, _ in lexicon.hits(words):
                    i = starts[at]
                    rows |= {(doc_id, toxic, " ".join(words[a:a + 2])) for a in (i - 1, i) if a >= 0 and a + 2 <= len(words)}
            yield pd.DataFrame(list(rows), columns=["doc_id", "toxic", "phrase"])

    found = texts.select("doc_id", "toxic", "words").mapInPandas(phrases, "doc_id long, toxic int, phrase string")
    clean, toxic = F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") > 0)
    rows = found.groupBy("phrase").agg(clean.alias("clean"), toxic.alias("toxic")).where(
        f"clean >= {least} and clean >= 10 * toxic").orderBy(F.desc("clean"), "phrase").limit(LEXICON_ENTRIES).collect()
    return [r["phrase"] for r in rows]


def score_documents(documents: DataFrame, lexicon: Lexicon, column: str = "toxicity") -> DataFrame:
    """Add the score of each ``text`` as ``column``, replacing one of that name; all rows and other columns are kept."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(text) for text in texts], dtype="float64")

    return documents.withColumn(column, score("text"))


def held_out(doc_id="doc_id"):
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from the documents that ``labels`` (doc_id, toxic) covers, but for those held out.

    At most ``TRAINING_DOCUMENTS`` labels are used, so they are few enough to be broadcast and the texts stay where they are.
    """
    labels = labels.where(~held_out()).where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
