"""Find licence notices in texts through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import table

#: Runs of letters, digits and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice and the key phrase in it that must stand in a text word for word."""

    label: str
    notice: str
    phrase: str

    @property
    def words(self) -> list[str]:
        return self.notice.split()

    @property
    def phrase_at(self) -> int:
        key = self.phrase.split()
        return next(i for i in range(len(self.words)) if self.words[i : i + len(key)] == key)


#: Key phrases that name a licence on their own.
PHRASES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Usual wordings of notices. A text may leave some words out, but not the key phrase.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use in source and binary forms"),
    Template("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
)


def _all(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of each template word, counted over all texts."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found = F.array_intersect(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower), _all(vocabulary))
    rows = docs.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in rows}
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _places(template: Template, weights: dict[str, float]) -> Column:
    """Positions where the key phrase stands.

    The two rarest words of the phrase are looked up among the rare words of the text. Each
    says where the phrase would start; a start that both name is read in full.
    """
    key = template.phrase.split()
    rare = sorted(range(len(key)), key=lambda i: (-weights[key[i]], i))[:2]
    starts = [F.transform(F.filter("hits", _is(key[i])), _minus(i)) for i in rare]
    both = F.array_intersect(*starts) if len(starts) == 2 else starts[0]
    return F.filter(both, lambda s: (s >= 0) & (F.transform(F.slice("words", s + 1, len(key)), F.lower) == _all(key)))


def _is(word: str) -> Callable[[Column], Column]:
    return lambda hit: hit["word"] == word


def _minus(places: int) -> Callable[[Column], Column]:
    return lambda hit: hit["at"] - places


def _share(template: Template, weights: dict[str, float]) -> Callable[[Column], Column]:
    """For a place of the key phrase: the share of the notice's weight whose words stand around it as in the notice."""
    total = sum(weights[w] for w in template.words)
    there = lambda start, i, w: F.when(F.lower(F.get("words", start + (i - template.phrase_at))) == w, F.lit(weights[w])).otherwise(0.0)
    return lambda start: sum((there(start, i, w) for i, w in enumerate(template.words)), F.lit(0.0)) / total


def find_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, least: float = 0.6) -> DataFrame:
    """Find licence phrases and notices in every text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per input row:
    doc_id, n_words, places (array of the word positions where a phrase of ``phrases``
    starts, in order), phrases (their labels), notices (labels of the notices of which the
    key phrase stands in the text with ``least`` or more of the notice's weight around it)
    and score (the largest such share; 0.5 where only a phrase was found, 0 without any).
    Null and empty texts have no words. Repeated rows return repeatedly, and an empty table
    gives an empty result. Only words that lead to a key phrase are looked up, the rarest
    ones by their inverse document frequency over all texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    weights = word_weights(docs, phrases + notices)
    index = sorted({w for t in phrases + notices for w in sorted(t.phrase.split(), key=lambda w: -weights[w])[:2]})
    words = docs.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    at = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(index), i)))
    hits = words.withColumn("rare", at).withColumn("hits", F.transform("rare", lambda i: F.struct(i.alias("at"), F.lower(F.get("words", i)).alias("word"))))
    placed = hits.select("doc_id", "words", *[_places(t, weights).alias(f"place_{k}") for k, t in enumerate(phrases + notices)])
    named = [F.when(F.size(f"place_{k}") > 0, F.lit(t.label)) for k, t in enumerate(phrases)]
    shares = [F.coalesce(F.array_max(F.transform(f"place_{k}", _share(t, weights))), F.lit(0.0)) for k, t in enumerate(notices, len(phrases))]
    scored = placed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.array_sort(F.concat(*[f"place_{k}" for k in range(len(phrases))])).alias("places"),
        F.array_compact(F.array(*named)).alias("phrases"), F.array(*shares).alias("shares"),
    )
    labels = F.array_compact(F.array(*[F.when(F.col("shares")[k] >= least, F.lit(t.label)) for k, t in enumerate(notices)]))
    best = F.array_max("shares")
    score = F.when(best >= least, best).when(F.size("phrases") > 0, F.lit(0.5)).otherwise(0.0)
    return scored.select("doc_id", "n_words", "places", "phrases", labels.alias("notices"), score.alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_licenses(table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        joined(F.col("phrases")).alias("base_labels"), joined(F.concat("phrases", "notices")).alias("labels"), "score",
    )
