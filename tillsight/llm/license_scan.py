"""Detect license notices with MinHash LSH over sliding windows of text, without Python UDFs.

Templates are bucketed by ``scale``, their shingle count rounded up to a power of two. For each scale, a text is split
into windows of ``2 * scale`` shingles with a stride of a quarter window, so a notice fits entirely in one window even
if inserted words make it 50% longer. LSH bands retrieve candidate templates, which are then verified by exact
containment: the fraction of the template's shingles present in the window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.batches import text_or_empty
from tillsight.llm.expressions import literal_table, bind_once
from tillsight.llm.license_notices import NOTICES

MAX_TEMPLATE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class MatchSettings:
    """Shingling and LSH parameters.

    ``miss_rate`` is the maximum false negative probability for a window that meets ``min_containment``.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    rows_per_band: int = 2
    miss_rate: float = 1e-4

    def needed(self, num_template_shingles: int) -> int:
        """Return the minimum number of template shingles that a matching window must contain."""
        return math.ceil(round(self.min_containment * num_template_shingles, 9))

    def bands(self, num_template_shingles: int, num_window_shingles: int) -> int:
        """Return the number of bands needed to meet ``miss_rate`` at the lowest Jaccard similarity a match can have."""
        min_overlap = self.needed(num_template_shingles)
        min_similarity = min_overlap / (
            num_window_shingles + num_template_shingles - min_overlap
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(min_similarity**self.rows_per_band))
        )


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``(doc_id, license, containment, first_word, template)`` for each license detected in a document.

    ``notices`` maps each license to its templates. They are broadcast, so their total size is limited to
    ``MAX_TEMPLATE_BYTES``. When several templates match the same words (e.g. two versions of a license), the
    highest-scoring one is selected, with ties going to the license name that sorts last. ``first_word`` is a
    zero-based word index, where a word is a sequence of letters and digits.

    Null texts, empty texts and texts without a license produce no rows. Each row is scanned independently, and
    matches are aggregated across rows with the same key, including null keys. Texts are never truncated, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    template_index = _TemplateIndex(docs, notices, settings)
    texts_df = docs.select(
        column(key).alias("doc_id"), text_or_empty(text).alias("text")
    )
    windows_df = _find_candidate_windows(texts_df, template_index, settings)

    bands_df = windows_df.withColumn(
        "band", F.explode(_lsh_band_keys(F.col("found.shingle"), settings))
    )
    band_matches_df = bands_df.join(
        F.broadcast(template_index.bands), ["scale", "band"]
    )
    candidates_df = band_matches_df.select(
        "doc_id", "version", "found", "number"
    ).distinct()

    matched_shingles = F.filter(
        "found", lambda entry: F.array_contains("shingles", entry.shingle)
    )
    pairs_df = candidates_df.join(
        F.broadcast(template_index.templates), "number"
    ).withColumn("found", matched_shingles)
    shared_count = F.size(F.array_distinct("found.shingle"))
    return _select_best_matches(
        pairs_df.withColumn("shared", shared_count).filter(
            F.col("shared") >= F.col("needed")
        )
    )


class _TemplateIndex:
    """Small lookup tables of the license templates, their shingles, their LSH bands and the per-scale parameters."""

    def __init__(
        self,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]],
        settings: MatchSettings,
    ):
        records = [
            {"license": name, "template": " ".join(t.split())}
            for name, templates in notices.items()
            for t in templates
        ]
        if (
            sum(len(entry["template"].encode()) for entry in records)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(f"The license templates exceed {MAX_TEMPLATE_BYTES} bytes")
        templates_df = literal_table(
            docs.sparkSession, records, "license: string, template: string"
        )
        tokenized_df = templates_df.withColumn("words", _words(F.col("template")))
        rows = tokenized_df.withColumn(
            "shingles", _build_shingles(F.col("words"), settings).shingle
        ).collect()
        if short_templates := [row.template for row in rows if not row.shingles]:
            raise ValueError(
                f"Templates need {settings.shingle_words} words or more: {short_templates}"
            )

        entries = [
            self._entry(template_id, row, settings)
            for template_id, row in enumerate(rows)
        ]
        for scale in {entry["scale"] for entry in entries}:
            scale_entries = [entry for entry in entries if entry["scale"] == scale]
            num_bands = max(
                settings.bands(len(entry["shingles"]), 2 * scale)
                for entry in scale_entries
            )
            min_overlap = min(entry["needed"] for entry in scale_entries)
            for entry in scale_entries:
                entry.update(bands=num_bands, fewest=min_overlap)
        fields = "number: int, license: string, template: string, shingles: array<long>, needed: int"
        index_df = literal_table(
            docs.sparkSession, entries, f"{fields}, scale: int, bands: int, fewest: int"
        )

        self.words = sorted({word for row in rows for word in row.words})
        self.templates = index_df.select(
            "number", "license", "template", "shingles", "needed"
        )
        self.shingles = index_df.select(
            F.explode("shingles").alias("shingle"), "scale", "bands", "fewest"
        ).distinct()
        self.bands = index_df.select(
            "number",
            "scale",
            F.explode(_lsh_band_keys(F.col("shingles"), settings)).alias("band"),
        )

    @staticmethod
    def _entry(template_id: int, row: Row, settings: MatchSettings) -> dict:
        unique_shingles = sorted(set(row.shingles))
        sizes = {
            "needed": settings.needed(len(unique_shingles)),
            "scale": 2 ** math.ceil(math.log2(len(row.shingles))),
        }
        return {
            "number": template_id,
            "license": row.license,
            "template": row.template,
            "shingles": unique_shingles,
            **sizes,
        }


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(
    words: Column, settings: MatchSettings, vocabulary: Sequence[str] | None = None
) -> Column:
    """Return ``(position, shingle)`` for each word n-gram, optionally only those whose first word is in ``vocabulary``."""

    def build_shingle(word: Column, position: Column) -> Column:
        in_vocabulary = F.lit(True) if vocabulary is None else word.isin(vocabulary)
        shingle_hash = F.xxhash64(
            *(words[position + offset] for offset in range(settings.shingle_words))
        )
        entry = F.struct(position.alias("position"), shingle_hash.alias("shingle"))
        return F.when(
            in_vocabulary & (position + settings.shingle_words <= F.size(words)), entry
        )

    return F.filter(F.transform(words, build_shingle), lambda entry: entry.isNotNull())


def _find_candidate_windows(
    texts_df: DataFrame, template_index: _TemplateIndex, settings: MatchSettings
) -> DataFrame:
    """Return the windows that could contain a template, with their shingles in the ``found`` column.

    Shingles that appear in no template of a scale are dropped from that scale's windows. This leaves containment
    unchanged, can only increase Jaccard similarity, and filters out most of the corpus before MinHash and the shuffle.
    """
    shingles = bind_once(
        _words(F.col("text")),
        lambda words: _build_shingles(words, settings, template_index.words),
    )
    versioned_df = texts_df.withColumn("version", F.xxhash64("text"))
    matched_df = versioned_df.select("doc_id", "version", F.inline(shingles)).join(
        F.broadcast(template_index.shingles), "shingle"
    )

    stride = F.ceil(F.col("scale") / 2)
    first_window = F.floor((F.col("position") - 2 * F.col("scale")) / stride) + 1
    last_window = F.floor(F.col("position") / stride)
    exploded_df = matched_df.withColumn(
        "window", F.explode(F.sequence(F.greatest(first_window, F.lit(0)), last_window))
    )
    window_shingles = F.sort_array(
        F.collect_set(F.struct("position", "shingle"))
    ).alias("found")
    windows_df = exploded_df.groupBy(
        "doc_id", "version", "scale", "bands", "fewest", "window"
    ).agg(window_shingles)
    return windows_df.filter(
        F.size(F.array_distinct("found.shingle")) >= F.col("fewest")
    )


def _lsh_band_keys(shingles: Column, settings: MatchSettings) -> Column:
    """Return one LSH key per band by hashing its MinHash values. The band count comes from the ``bands`` column."""

    def compute_band_keys(values: Column) -> Column:
        def compute_minhash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(values, lambda value: F.xxhash64(value, band, F.lit(row)))
            )

        def hash_band(band: Column) -> Column:
            return F.xxhash64(
                *(compute_minhash(band, row) for row in range(settings.rows_per_band))
            )

        return F.transform(F.sequence(F.lit(1), F.col("bands")), hash_band)

    return bind_once(shingles, compute_band_keys)


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Assign each matched shingle to its highest-scoring template and return the best template per document and license.

    A template qualifies only if more than half of its shingles are assigned to it.
    """
    template_size = F.size("shingles")
    score = F.col("shared") - 2 * (template_size - F.col("shared"))
    scored_df = matches_df.withColumns(
        {
            "merit": score,
            "containment": F.col("shared") / template_size,
            "size": template_size,
        }
    )
    match = F.struct("merit", "license", "template", "containment", "size")
    shingle_matches_df = scored_df.select(
        "doc_id", "version", match.alias("match"), F.inline("found")
    )
    assigned_df = shingle_matches_df.groupBy(
        "doc_id", "version", "position", "shingle"
    ).agg(F.max("match").alias("match"))

    templates_df = assigned_df.groupBy(
        "doc_id", "match.license", "match.template", "match.size"
    ).agg(
        F.size(F.collect_set("shingle")).alias("kept"),
        F.max("match.containment").alias("containment"),
        F.min("position").alias("first_word"),
    )
    best_match = F.max(F.struct("kept", "containment", "first_word", "template")).alias(
        "best"
    )
    licenses_df = (
        templates_df.filter(2 * F.col("kept") > F.col("size"))
        .groupBy("doc_id", "license")
        .agg(best_match)
    )
    return licenses_df.select(
        "doc_id", "license", "best.containment", "best.first_word", "best.template"
    )
