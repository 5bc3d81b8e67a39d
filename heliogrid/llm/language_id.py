"""Language identification by compression.

Text compresses best against a dictionary of its own language.  One raw-content zstandard
dictionary per language is cut from labelled documents; a text is compressed against each of
them and takes the language that needs the fewest bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.frames import texts_of

SAMPLE_DOCUMENTS = 64        # labelled documents read per language
SAMPLE_CHARS = 4_000         # characters taken from each of them
BLOCK_BYTES = 8_192          # long texts are compressed in blocks, so that the dictionary keeps counting
LEVEL = 6
UNDETERMINED = "und"


def spelling(text: Column) -> Column:
    """A text's letters in lower case, everything else reduced to single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                     chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary text per language from a bounded sample of ``doc_id``, ``text``, ``lang``.

    The documents with the least id hashes are taken, ``documents`` per language and
    ``chars`` characters of each, so what reaches the driver does not grow with the table.
    Each scan task forwards at most ``documents`` rows per language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", "doc_id", spelling(F.left("text", F.lit(chars))).alias("text"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= documents)
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("texts")))
    return {row["lang"]: " ".join(x["text"] for x in row["texts"]).encode() for row in rows.collect()}


def _compressors(samples: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False)
    made = []
    for name in sorted(samples):
        content = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=parameters)
        made.append(zstandard.ZstdCompressor(dict_data=content, compression_params=parameters))
    return made


def _classifier(samples: dict[str, bytes], min_margin: float, least_bytes: int):
    """A function from spelled texts to their languages, scores and margins."""
    names, compressors = sorted(samples), _compressors(samples)

    def classify(text: str | None) -> tuple[str, float, float]:
        if not text or not names:
            return UNDETERMINED, 0.0, 0.0
        data = text.encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
        best = min(sizes)
        second = sorted(sizes)[1] if len(sizes) > 1 else best + len(data)
        margin = (second - best) / second
        if margin < min_margin and len(data) >= least_bytes:
            return UNDETERMINED, 0.0, margin
        return names[sizes.index(best)], 1.0 / sum(2.0 ** (-8 * min(size - best, 100)) for size in sizes), margin

    return classify


def identify_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.0,
                      least_bytes: int = 0) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``margin``.

    ``margin`` is how many bytes the runner-up needs more, as a share of its size; ``score`` is
    the winner's weight when a language that needs b bytes weighs 2^-8b.  A text is ``und`` with
    score 0 when it is null or has no letter, when its margin is below ``min_margin`` although
    it has ``least_bytes`` bytes of letters to judge by, or when no language was learned.  Ties
    go to the first language by name.  Repeated rows are judged each.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(samples, min_margin, least_bytes)
        for batch in batches:
            found = [classify(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([x[i] for x in found], kind)
                                           for i, kind in enumerate((pa.string(), pa.float64(), pa.float64())))],
                names=["doc_id", "lang_pred", "score", "margin"])

    return texts_of(docs).withColumn("text", spelling(F.col("text"))).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, margin double")


def keep_identified(docs: DataFrame, samples: dict[str, bytes], min_margin: float, least_bytes: int) -> DataFrame:
    """The rows of ``docs``, unchanged, whose language :func:`identify_language` can tell."""
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(samples, min_margin, least_bytes)
        for batch in batches:
            told = [classify(text)[0] != UNDETERMINED for text in batch.column("_spelling").to_pylist()]
            yield batch.select(columns).filter(pa.array(told, pa.bool_()))

    return docs.withColumn("_spelling", spelling(F.col("text"))).mapInArrow(keep, docs.schema)
