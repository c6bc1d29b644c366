"""Language identification by compression.

Every language gets a dictionary of raw text. A text is cut into blocks, each
block is compressed with every dictionary, and the language whose dictionary
gives the fewest bytes in total wins. A text is rejected when the runner-up is
too close for the text's length.

Dictionaries come from a bounded sample of labelled rows
(``SAMPLE_ROWS`` per language, ``EXCERPT`` characters from anywhere in each);
every text is read whole when it is predicted. Defined results: a null text or one without
a letter is ``und`` with score 0 and rejected; an empty training set makes
every text ``und``; ties go to the first language in code point order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import excerpt, is_held_out, read_table, tidy, uniform

UNDETERMINED = "und"
#: Labelled rows per language that go into its dictionary, on average.
SAMPLE_ROWS = 400
#: Characters taken of each sampled row.
EXCERPT = 600
#: Bytes of text compressed at once; a longer block would learn from itself.
BLOCK = 512
LEVEL = 3
#: A lead over the runner-up up to this is too narrow, as a share of the winner's bytes.
MARGIN = 0.002

_SYMBOLS = re.compile(r"[^\w\s]+|\d+")


def _letters(text: str) -> bytes:
    """Small letters and white space only; symbols and capitals tell no language."""
    return _SYMBOLS.sub("", text.lower()).encode("utf-8")


def language_samples(docs: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """Sample text per language from rows that have both a text and a language.

    Rows are chosen by a hash of their key at a rate that gives about ``rows``
    per language, so only the sample ever reaches the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    rate = F.element_at(F.create_map(*[x for lang, n in counts.items() for x in
                                       (F.lit(lang), F.lit(min(1.0, rows / n)))]), F.col("lang"))
    sample = labelled.where(uniform(F.col("doc_id"), F.lit("language sample")) <= rate).select(
        "lang", "doc_id", excerpt(F.col("text"), EXCERPT, F.col("doc_id")).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: _letters("\n".join(parts)) for lang, parts in texts.items()}


class CompressionClassifier:
    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.compressors = []
        for language in self.languages:
            words = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=words, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        data = _letters(text)
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return [sum([len(c.compress(b)) for b in blocks]) for c in self.compressors]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the lead is too narrow."""
        sizes = self.sizes(text)
        if not sizes:
            return UNDETERMINED, 0.0, True
        best = min(sizes)
        language = self.languages[sizes.index(best)]
        # a byte saved is eight bits of evidence; one bit per byte is a cautious count
        score = 1 / sum(2.0 ** max(best - s, -60) for s in sizes)
        others = sorted(sizes)[1:2]
        return language, score, bool(others) and others[0] - best <= MARGIN * best


def identified(docs: DataFrame, samples: dict[str, bytes],
               names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """``docs`` (``doc_id, text`` and more) with language, score and rejection in front.

    ``names`` are the new columns' names; columns of ``docs`` with these names are replaced.
    """
    lettered = f"letters_{uuid.uuid4().hex}"
    kept = [c for c in docs.columns if c not in names]
    rows = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(lettered))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = CompressionClassifier(samples)
        for batch in batches:
            found = [model.classify(t) if letters else (UNDETERMINED, 0.0, True)
                     for t, letters in zip(batch["text"], batch[lettered])]
            out = pd.DataFrame(found, columns=list(names))
            yield pd.concat([out, batch[kept].reset_index(drop=True)], axis=1)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    added = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, ("string", "double", "boolean")))
    return rows.mapInPandas(tidy(predict), f"{added}, {fields}")


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language cannot be told, columns unchanged.

    Languages are learned from the rows that have a ``lang``. Without any such
    row no language is known, so nothing can be rejected and all rows stay.
    """
    samples = language_samples(docs)
    if not samples:
        return docs
    names = tuple(f"{name}_{uuid.uuid4().hex}" for name in ("language", "score", "rejected"))
    return identified(docs, samples, names).where(~F.col(names[2])).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(~is_held_out(F.col("doc_id"))))
    return identified(docs.select("doc_id", "text"), samples).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
