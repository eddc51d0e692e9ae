"""Document quality by co-training a text view and a metadata view.

Two classifiers see a document differently: one its words and their make-up,
one its source, language and length. Both learn from labelled documents. In
each round, either names the unlabelled documents it is surest of, and the
other learns from them too. A last step, fitted on labelled documents that
neither has seen, calibrates both views into one probability. This is done for
each label, here quality and toxic, and every document is scored.

The models are fitted on at most ``SAMPLE`` labelled and ``SAMPLE`` unlabelled
documents, drawn by a hash of the id, and ``RARE`` more for each value of a label, so
that a rare one is learned from a large table too. Scoring covers all documents.

Defined cases: a null or empty text has no words and is scored by its metadata
and its empty make-up; null metadata is a value of its own; labels that are null
or name no document are ignored; with several labels for one document the least
quality and the greatest toxicity count; a label with fewer than ``FEWEST``
cases on either side cannot be learned, and no document is rejected by it;
repeated rows are each scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.text import hash_words, split_words

SAMPLE = 8000
RARE = 500
FEWEST = 20
WORDS = 400
ROUNDS = 3
SURE = 0.98
GROWTH = 500
RIDGE = 1.0
BUCKETS = 64
BLOCK = 1024
GROUPS = [(65, 90), (97, 122), (48, 57), (33, 47), (58, 64), (124, 124), (10, 10), (128, 255)]
#: The scores of a document with nothing against it.
ACCEPTED = {"quality": 1.0, "toxic": 0.0}
METADATA = ("source", "lang", "n_chars")


def _word_set(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words without punctuation at their ends, and measures of the text's make-up."""
    words = split_words(text)
    distinct = np.unique(hash_words([w.strip(b".,;:!?\"'()") for w in set(words)]))
    counts = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    n = max(int(counts.sum()), 1)
    shares = [counts[low : high + 1].sum() / n for low, high in GROUPS]
    return distinct, np.array([*shares, n / (len(words) + 1) / 10, len(distinct) / (len(words) + 1), np.log1p(len(words)) / 10])


def _metadata(rows: pd.DataFrame) -> np.ndarray:
    """Source and language as hashed indicators, and the length on a log scale."""
    out = np.zeros((len(rows), 2 * BUCKETS + 2))
    for i, column in enumerate(METADATA[:2]):
        names = [b"" if not isinstance(x, str) else x.encode() + b"=" for x in rows[column]]
        out[np.arange(len(rows)), i * BUCKETS + (hash_words(names) % np.uint64(BUCKETS)).astype(int)] = 1
    length = np.log1p(np.maximum(pd.to_numeric(rows["n_chars"]).fillna(0).to_numpy(float), 0)) / 10
    out[:, -2], out[:, -1] = length, length**2
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(view: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method, on rows whose ``guess`` is not NaN; the last weight is the constant.

    The sums go over ``BLOCK`` rows at a time, so that the view is never copied as a whole.
    """
    taught = np.flatnonzero(~np.isnan(guess))
    weights, penalty = np.zeros(view.shape[1] + 1), np.full(view.shape[1] + 1, RIDGE)
    penalty[-1] = 1e-6
    for _ in range(8):
        slope, curve = penalty * weights, np.diag(penalty)
        for start in range(0, len(taught), BLOCK):
            rows = taught[start : start + BLOCK]
            x = np.column_stack([view[rows], np.ones(len(rows))])
            p = _sigmoid(x @ weights)
            slope += x.T @ (p - guess[rows])
            curve += (x * (p * (1 - p) + 1e-9)[:, None]).T @ x
        weights -= np.linalg.solve(curve, slope)
    return weights


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _telling_words(words: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the two sides, relative to chance."""
    every = np.unique(np.concatenate(words))
    yes, seen = np.zeros(len(every)), np.zeros(len(every), int)
    for own, side in zip(words, y):
        at = np.searchsorted(every, own)  # each word once
        yes[at] += side
        seen[at] += 1
    share = y.mean()
    score = np.abs(yes - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    return np.sort(every[np.argsort(-score, kind="stable")[:WORDS]])


def _presence(words: list[np.ndarray], telling: np.ndarray) -> np.ndarray:
    out = np.zeros((len(words), len(telling)), bool)
    for row, own in zip(out, words):
        at = np.searchsorted(telling, own)
        at[at == len(telling)] = 0
        row[at[telling[at] == own]] = 1
    return out


@dataclass
class CoTrained:
    """Both views of one label and how they combine; without them, one score for all."""

    default: float
    telling: np.ndarray | None = None
    text: np.ndarray | None = None
    metadata: np.ndarray | None = None
    combined: np.ndarray | None = None

    def score(self, words: list[np.ndarray], makeup: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.combined is None:
            return np.full(len(words), self.default)
        text = np.column_stack([_presence(words, self.telling), makeup])
        views = np.column_stack([_logit(text, self.text), _logit(metadata, self.metadata)])
        return _sigmoid(_logit(views, self.combined))


def co_train(words: list[np.ndarray], makeup: np.ndarray, metadata: np.ndarray, labels: np.ndarray, default: float) -> CoTrained:
    """Fit both views; ``labels`` holds 0, 1 or NaN where there is none."""
    known = np.flatnonzero(~np.isnan(labels))
    if min((labels[known] == 0).sum(), (labels[known] == 1).sum()) < FEWEST:
        return CoTrained(default)
    held, learned = known[::5], np.setdiff1d(known, known[::5])
    telling = _telling_words([words[i] for i in learned], labels[learned])
    views = (np.column_stack([_presence(words, telling), makeup]), metadata)
    guesses = [labels.copy(), labels.copy()]
    for guess in guesses:
        guess[held] = np.nan
    pool = np.isnan(labels)
    for turn in range(ROUNDS + 1):
        models = [_fit(view, guess) for view, guess in zip(views, guesses)]
        if turn == ROUNDS:
            break
        for own, other in ((0, 1), (1, 0)):
            p = _sigmoid(_logit(views[own], models[own]))
            for side, sure in ((1.0, p), (0.0, 1 - p)):
                new = np.flatnonzero(pool & np.isnan(guesses[other]) & (sure >= SURE))
                guesses[other][new[np.argsort(-sure[new], kind="stable")[:GROWTH]]] = side
    both = np.column_stack([_logit(view, model) for view, model in zip(views, models)])
    return CoTrained(default, telling, *models, _fit(both[held], labels[held]))


def _sampled(documents: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Up to SAMPLE labelled and SAMPLE unlabelled documents and RARE of each label value, with labels and features."""
    once = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    ids = documents.select("doc_id").where("doc_id IS NOT NULL").distinct()
    lot = F.xxhash64(F.lit("quality"), F.col("doc_id"))
    usable = ids.join(once, "doc_id")
    labelled = usable.orderBy(lot, "doc_id").limit(SAMPLE)
    for value in ("quality = 0", "quality = 1", "toxic = 0", "toxic = 1"):
        # The same order, so that these are new rows only where the value is rare.
        labelled = labelled.unionByName(usable.where(value).orderBy(lot, "doc_id").limit(RARE))
    labelled = labelled.distinct()
    others = ids.join(once, "doc_id", "left_anti").orderBy(lot, "doc_id").limit(SAMPLE)
    drawn = labelled.unionByName(others, allowMissingColumns=True)

    def describe(batches):
        for batch in batches:
            found = [_word_set(text) for text in batch["text"]]
            yield batch.drop(columns="text").assign(words=[w.tobytes() for w, _ in found], makeup=[m for _, m in found])

    # The drawn ids are at most 2 * SAMPLE + 4 * RARE rows.
    rows = documents.select("doc_id", "text", *_metadata_columns(documents)).join(F.broadcast(drawn), "doc_id")
    schema = "doc_id {}, source string, lang string, n_chars double, quality double, toxic double, words binary, makeup array<double>"
    cast = rows.withColumns({"quality": F.col("quality").cast("double"), "toxic": F.col("toxic").cast("double")})
    found = cast.mapInPandas(describe, schema.format(documents.schema["doc_id"].dataType.simpleString())).toPandas()
    return found.sort_values(["doc_id", "words"]).drop_duplicates("doc_id")


def _metadata_columns(documents: DataFrame):
    """The metadata columns, null where the table has none."""
    kinds = {"source": "string", "lang": "string", "n_chars": "double"}
    return [(F.col(c) if c in documents.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]


def train(documents: DataFrame, labels: DataFrame) -> dict[str, CoTrained]:
    """A model for each label, quality and toxic."""
    sample = _sampled(documents, labels)
    if sample.empty:
        return {name: CoTrained(default) for name, default in ACCEPTED.items()}
    words = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    makeup, metadata = np.stack(sample["makeup"]), _metadata(sample)
    return {name: co_train(words, makeup, metadata, sample[name].to_numpy(float), default) for name, default in ACCEPTED.items()}


def _scores(rows: pd.DataFrame, models: dict[str, CoTrained]) -> pd.DataFrame:
    """The probability of each label, and accepted, for rows of text and metadata."""
    found = [_word_set(text) for text in rows["text"]]
    views = [w for w, _ in found], np.stack([m for _, m in found]), _metadata(rows)
    quality, toxic = (models[name].score(*views) for name in ACCEPTED)
    return pd.DataFrame({"quality": quality, "toxic": toxic, "accepted": (quality >= 0.5) & (toxic < 0.5)})


def score_documents(documents: DataFrame, models: dict[str, CoTrained]) -> DataFrame:
    """doc_id, the probability of each label, and accepted: good quality likelier than not, toxicity not."""

    def run(batches):
        for batch in batches:
            if not batch.empty:
                yield _scores(batch, models).assign(doc_id=batch["doc_id"].array)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", *_metadata_columns(documents)).mapInPandas(
        run, f"doc_id {id_type}, quality double, toxic double, accepted boolean"
    )


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the trained classifier rejects; each row is judged by itself, whatever its id."""
    models = train(documents, labels)

    @F.pandas_udf("boolean")
    def accepted(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"text": text, "source": source, "lang": lang, "n_chars": n_chars})
        return pd.Series([], dtype=bool) if rows.empty else _scores(rows, models)["accepted"]

    return documents.where(accepted("text", *_metadata_columns(documents)))
