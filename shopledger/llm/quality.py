"""A text quality classifier based on dictionary compression.

One Zstandard dictionary is trained on text labelled good and one on text labelled bad. A text's
margin is the per-byte difference between its two compressed sizes. Repetitive text compresses
equally well with any dictionary, so calibration uses both the margin and the compression ratio.
Scoring is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import median

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.calibration import Calibration, calibrate
from shopledger.session import written

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 256
_COMPRESSION_LEVEL = 1
# Smoothing prior, in bytes of typical text, so that a byte or two cannot swing a short text's score.
_PRIOR_BYTES = 64
_FOLDS = 5
_LABELS = (1, 0)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, the median compression ratio of good text with each, and a calibration."""

    dictionaries: tuple[bytes, bytes]
    typical: tuple[float, float]
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is good, or 0 if it is null or empty."""
        sizes = _compressed_sizes(text, self.dictionaries)
        probability = self.calibration.probability(
            *_margin_and_ratio(sizes, self.typical)
        )
        return F.when(sizes["plain"] > 0, probability).otherwise(0.0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    dictionary_bytes: int = 1 << 14,
    excerpt_chars: int = 1024,
) -> QualityModel:
    """Fit a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Training uses at most ``sample_rows`` documents per class and ``excerpt_chars`` characters of
    each. A hash of the id determines both the sampled documents and their excerpt offsets.
    Null ids, null or conflicting labels and empty texts are ignored, and duplicate rows count
    once. With no training examples, every non-empty text scores 0.5.
    """
    texts = documents.select("doc_id", "text").filter(F.col("text") != "")
    examples = written(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("lot"))
    )
    good, bad = (
        examples.filter(F.col("quality") == label).orderBy("lot").limit(sample_rows)
        for label in _LABELS
    )
    excerpt_start = (
        F.pmod("lot", F.greatest(F.length("text") - excerpt_chars, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = sorted(
        texts.join(F.broadcast(good.union(bad)), "doc_id")
        .groupBy("lot", "quality")
        .agg(F.min(F.substring("text", excerpt_start, excerpt_chars)))
        .collect()
    )
    class_counts = dict(examples.groupBy("quality").count().collect())
    samples = [
        [text.encode() for _, quality, text in excerpts if quality == label]
        for label in _LABELS
    ]
    return _fit(
        samples, [class_counts.get(label, 0) for label in _LABELS], dictionary_bytes
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose full ``text`` scores at least ``threshold``, keeping all columns.

    Every row is scored independently, including duplicates and rows with null ids.
    """
    return documents.filter(model.score(F.col("text")) >= threshold)


def _fit(
    samples: list[list[bytes]], class_counts: list[int], dictionary_bytes: int
) -> QualityModel:
    """Train the dictionaries on all excerpts and calibrate on out-of-fold compressed sizes.

    Excerpts are weighted to match the class distribution of the full label set.
    """
    sizes_by_class = [[], []]
    for fold in range(_FOLDS):
        train_samples = [
            [x for n, x in enumerate(sample) if n % _FOLDS != fold]
            for sample in samples
        ]
        dictionaries = _train_class_dictionaries(train_samples, dictionary_bytes)
        for sizes, sample in zip(sizes_by_class, samples):
            sizes += _measure_compression(sample[fold::_FOLDS], dictionaries)
    median_ratios = tuple(
        median([sizes[name] / sizes["plain"] for sizes in sizes_by_class[0]] or [1.0])
        for name in ("good", "bad")
    )
    calibration_rows = []
    for label, class_count, class_sizes in zip(_LABELS, class_counts, sizes_by_class):
        for sizes in class_sizes:
            weights = label * class_count / len(class_sizes), (
                1 - label
            ) * class_count / len(class_sizes)
            calibration_rows.append(
                (*_margin_and_ratio(sizes, median_ratios), *weights)
            )
    return QualityModel(
        _train_class_dictionaries(samples, dictionary_bytes),
        median_ratios,
        calibrate(calibration_rows, 2),
    )


def _train_class_dictionaries(
    samples: list[list[bytes]], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, equally sized to avoid bias towards the larger class."""
    size = min(
        [max_bytes, *(sum(map(len, sample)) // 2 for sample in samples if sample)]
    )
    return tuple(_train_dictionary(sample, size) for sample in samples)


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data: fall back to using the raw text as the dictionary.
        return b"".join(blocks)[: 2 * size]


def _margin_and_ratio(
    sizes: Mapping | Column, median_ratios: tuple[float, float]
) -> tuple:
    """Return the smoothed per-byte margin (bad minus good size) and mean compression ratio."""
    good, bad = (
        sizes[name] + _PRIOR_BYTES * ratio
        for name, ratio in zip(("good", "bad"), median_ratios)
    )
    uncompressed = sizes["plain"] + _PRIOR_BYTES
    return (bad - good) / uncompressed, (bad + good) / 2 / uncompressed


def _measure_compression(
    texts: Iterable[bytes], dictionaries: tuple[bytes, bytes]
) -> Iterator[dict]:
    """Yield each text's byte size: uncompressed (``plain``) and per dictionary (``good``, ``bad``)."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    for text in texts:
        blocks = _blocks(text)
        good, bad = (
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        )
        yield {"plain": len(text), "good": good, "bad": bad}


def _compressed_sizes(text: Column, dictionaries: tuple[bytes, bytes]) -> Column:
    result_type = pa.struct(dict.fromkeys(("plain", "good", "bad"), pa.int64()))

    @F.arrow_udf("plain long, good long, bad long")
    def compressed_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            contents = (
                content.as_py() or b"" for content in texts.cast(pa.large_binary())
            )
            yield pa.array(
                list(_measure_compression(contents, dictionaries)), result_type
            )

    return compressed_sizes(text)
