"""Language identification by Bayesian fusion of independent evidence.

For every language the log-probabilities of four sources add up: the text under a
byte-trigram model, the language that the page's markup (or the record) declares,
and a prior that is smoothed in a hierarchy, the host's own languages toward those
of its address suffix, and these toward the whole corpus.  The priors come from
grouped sums of the documents' own probabilities; a document never counts toward
the prior it is judged by.

One more hypothesis, that the text is in none of the languages, takes every trigram
for equally likely.  It wins where the trigrams are rarer in each language than
chance would have them: texts in another language or script, and random letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh, sampled

#: Labelled documents that the trigram model is fitted on, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 3_000, 20_000
#: Share of declared languages that are taken to be right.
DECLARED_RIGHT = 0.8
#: Documents of the level above that a prior is smoothed with.
SMOOTHING = 20.0
#: A prior table up to this many hosts is broadcast; a larger one is joined by key.
BROADCAST_HOSTS = 200_000

_CELLS = 1 << 16
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
_CHUNK = 1 << 20


def _trigrams(text: str) -> np.ndarray:
    """Hash cells of the byte trigrams of a text's letters."""
    plain = b" " + b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(plain, np.uint8).astype(np.uint32)
    return (codes[:-2] * 7919 + codes[1:-1] * 263 + codes[2:]) & (_CELLS - 1)


class Trigrams:
    """Log-probability of every trigram in every language, fitted on labelled texts."""

    def __init__(self, rows: list[tuple[str, str]]) -> None:
        self.languages = sorted({language for language, _ in rows})
        counts = np.full((_CELLS, len(self.languages)), 0.5)
        for language, text in rows:
            counts[:, self.languages.index(language)] += np.bincount(_trigrams(text), minlength=_CELLS)
        self.logs = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    def score(self, text: str) -> list[float] | None:
        """Log-likelihood in each language and, last, in none of them; None for a text without letters.

        Every letter is in three trigrams, so the sum is divided by three.
        """
        found = _trigrams(text)
        if not len(found):
            return None
        parts = [self.logs[found[at : at + _CHUNK]].sum(axis=0, dtype=np.float64) for at in range(0, len(found), _CHUNK)]
        return [*(sum(parts) / 3).tolist(), -len(found) * float(np.log(_CELLS)) / 3]


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> Trigrams:
    """Fit on a sample of about ``SAMPLE_ROWS`` labelled rows with texts of up to ``SAMPLE_CHARS`` characters."""
    rows = labelled.select(column(labelled, language).alias("language"), column(labelled, text).alias("text"))
    rows = sampled(rows.where(F.col("language").isNotNull()), SAMPLE_ROWS)
    return Trigrams([tuple(r) for r in rows.where(F.length("text") <= SAMPLE_CHARS).collect()])


def _probabilities(logs: Column) -> Column:
    """Normalized probabilities from log-probabilities."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _smoothed(sums: Column, prior: Column) -> Column:
    total = F.aggregate(sums, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(sums, prior, lambda n, p: (n + SMOOTHING * p) / total)


def identify(
    docs: DataFrame, model: Trigrams, text: Column, declared: Column, host: Column, least: float = 0.5
) -> DataFrame:
    """Add ``language``, ``confidence`` and ``identified`` to ``docs``.

    ``declared`` is a language tag (its first part counts) and ``host`` an
    address, whose last part is its suffix; either may be NULL or unknown, and
    then adds nothing.  A text without letters (NULL and empty ones too) has no
    language, nor has one that is most likely in none of the model's languages;
    ``identified`` is false for both and below ``least`` confidence.  A
    model without languages identifies nothing.  Columns with one of the three
    names are replaced.
    """
    docs = docs.select(*[column(docs, c) for c in docs.columns if c.lower() not in ("language", "confidence", "identified")])
    names = model.languages
    if not names:
        none = {"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "identified": F.lit(False)}
        return docs.withColumns(none)
    score = F.arrow_udf(lambda texts: pa.array([model.score(t.as_py() or "") for t in texts], pa.list_(pa.float64())), "array<double>")
    site, suffix, logs, own, prior, sums = fresh(docs, "site", "suffix", "logs", "own", "prior", "sums")

    tag = F.lower(F.regexp_extract(declared, "^ *([A-Za-z]+)", 1))
    hint = [
        F.when(~tag.isin(names) | tag.isNull(), 0.0)
        .when(tag == name, F.log(F.lit(DECLARED_RIGHT)))
        .otherwise(float(np.log((1 - DECLARED_RIGHT) / max(1, len(names) - 1))))
        for name in [*names, ""]
    ]
    scored = docs.withColumns({site: F.lower(F.coalesce(host, F.lit(""))), logs: score(text)})
    scored = scored.withColumn(logs, F.zip_with(logs, F.array(*hint), lambda a, b: a + b)).withColumn(own, _probabilities(F.col(logs)))

    sites = scored.where(F.col(own).isNotNull()).groupBy(site).agg(F.array(*[F.sum(F.col(own)[i]) for i in range(len(hint))]).alias(sums))
    sites = sites.withColumn(suffix, F.regexp_extract(site, r"\.([a-z]+)$", 1)).checkpoint()

    def level(rows: DataFrame) -> Column:
        return F.array(*[F.sum(F.col(sums)[i]) for i in range(len(hint))])

    even = F.array(*[F.lit(1 / len(hint))] * len(hint))
    whole = sites.agg(level(sites).alias("all")).select(_smoothed(F.coalesce("all", F.array(*[F.lit(0.0)] * len(hint))), even).alias("all")).first()[0]
    corpus = F.array(*[F.lit(x if x is not None else 1 / len(hint)) for x in whole])
    by_suffix = sites.groupBy(suffix).agg(level(sites).alias(prior)).withColumn(prior, _smoothed(F.col(prior), corpus))
    priors = sites.join(by_suffix, suffix).select(site, sums, prior)
    if sites.count() <= BROADCAST_HOSTS:
        priors = F.broadcast(priors)

    others = F.zip_with(sums, own, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    fused = F.zip_with(logs, _smoothed(others, F.col(prior)), lambda a, p: a + F.log(p))
    judged = scored.join(priors, site, "left").withColumn(own, _probabilities(fused))
    best = F.array_max(F.slice(own, 1, len(names)))
    known = best >= F.col(own)[len(names)]
    result = judged.withColumns(
        {
            "language": F.when(known, F.element_at(F.array(*map(F.lit, names)), F.array_position(own, best).cast("int"))),
            "confidence": F.coalesce(best, F.lit(0.0)),
        }
    )
    identified = F.col("language").isNotNull() & (F.col("confidence") >= least)
    return result.select(*docs.columns, "language", "confidence", identified.alias("identified"))


def page_text(html: Column) -> Column:
    """The visible text of a page: scripts, styles, comments and tags left out."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, "&#?[A-Za-z0-9]+;", " ")


def page_language(html: Column) -> Column:
    """The language tag that the page's markup declares."""
    return F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z-]+)""", 1), F.lit(""))
