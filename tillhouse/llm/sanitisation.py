"""Redaction of personal data and the terms that disclose it (Sanchez and Batet, "C-sanitized", 2016).

The protected entities are the identifiers in the corpus and any words the caller specifies. Masking an
entity is not enough if a co-occurring word rarely appears without it, so disclosure risk is estimated from
the corpus: an entity has information content -log p(entity), and a term discloses their pointwise mutual
information (PMI), log p(entity | term) / p(entity). A term that discloses nearly all of any entity's
information is redacted everywhere: generalised to its prefix if that is safe, and otherwise removed.

Estimates for a rare entity are unreliable, because any rare co-occurring word would appear to disclose it.
Rare entities are therefore pooled by kind and scored as one. Only the words surrounding the identifiers
count towards a pool, because a token that many identifiers share, such as "com", discloses none of them.

This module uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import prefix_scan, bind_once
from tillhouse.llm.corpus import (
    broadcast_if_small,
    join_row_results,
    text_key,
    select_texts,
)
from tillhouse.llm.identifiers import IDENTIFIER_RULES, find_spans
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]++"
_BLOOM_FILTER_SLOTS = 2**20


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities are protected and when a term counts as disclosing one.

    Attributes:
        max_disclosure: A term is redacted if it discloses at least this fraction of an entity's information.
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur; fewer
            are treated as chance. Entities that occur in fewer texts are pooled by kind.
        stem_letters: Length of the prefix kept when a term is generalised.
        protected_words: Single words, such as names, to protect in addition to the identifiers.
    """

    max_disclosure: float = 0.95
    min_support: int = 3
    stem_letters: int = 3
    protected_words: tuple[str, ...] = ()


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return `doc_id`, sanitised `text` and redacted `spans` for every row, including duplicates and null ids.

    A span has `kind`, `start`, `end` (code point offsets in the original, end exclusive) and `replacement`.
    Spans are sorted by start, then by kind in `IDENTIFIER_RULES` order. If identifiers of different kinds
    overlap, the first one's replacement covers them all. Null text becomes an empty string.
    """
    texts = select_texts(docs).withColumn("text_key", text_key())
    disclosive_terms = find_disclosive_terms(docs, policy).select("term", "replacement")
    words = texts.select(
        "doc_id", "text_key", F.explode(_distinct_words(F.col("text"))).alias("term")
    )
    replacements = (
        lookup(_apply_bloom_filter(words, disclosive_terms), disclosive_terms, ["term"])
        .groupBy("doc_id", "text_key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
                "to_hide"
            )
        )
    )
    return (
        join_row_results(
            texts,
            materialize(
                replacements, create_output_folder(docs.sparkSession, "terms-to-hide")
            ),
        )
        .withColumn("spans", _find_redaction_spans(F.col("text"), F.col("to_hide")))
        .select(
            "doc_id",
            _replace_spans(F.col("text"), F.col("spans")).alias("text"),
            "spans",
        )
    )


def find_disclosive_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lowercase `term` to redact, its maximum `disclosure` of any entity, and its `replacement`.

    Probabilities are fractions of all documents. Duplicates of a text that contains an entity add no
    evidence and are counted once. An entity present in every document has no information to disclose.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "disclosure") as temp_dir:
        scores = materialize(
            _compute_disclosure_scores(select_texts(docs), policy, temp_dir), temp_dir
        )
        word_scores = scores.where(~F.col("term").endswith("*")).withColumn(
            "stem", _stem(F.col("term"), policy)
        )
        stem_scores = scores.where(F.col("term").endswith("*")).toDF(
            "stem", "stem_disclosure"
        )
        can_generalise = F.col("stem_disclosure").isNull() & (
            F.length("term") > policy.stem_letters
        )
        detected_terms = lookup(word_scores, stem_scores, ["stem"], "left").select(
            "term",
            "disclosure",
            F.when(can_generalise, F.col("stem"))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement"),
        )
        protected_words = sorted({word.lower() for word in policy.protected_words})
        policy_terms = create_literal_df(
            spark,
            [(word, 1.0, REDACTION_PLACEHOLDER) for word in protected_words],
            detected_terms.schema.toDDL(),
        )
        return materialize(
            detected_terms.where(~F.col("term").isin(protected_words)).union(
                policy_terms
            ),
            create_output_folder(spark, "terms"),
        )


def _compute_disclosure_scores(
    texts: DataFrame, policy: DisclosurePolicy, temp_dir: str
) -> DataFrame:
    """Return `term` and `disclosure` for the words and stems that reach `policy.max_disclosure` for any entity."""
    texts = texts.select(
        "text", _extract_entities(F.col("text"), policy).alias("entities")
    )
    entity_texts = materialize(
        texts.where(F.size("entities") > 0).groupBy("text", "entities").count(),
        temp_dir,
    )
    duplicate_corrections = entity_texts.where("count > 1").select(
        "text", 1 - F.col("count")
    )
    weighted_texts = texts.select("text", F.lit(1).alias("weight")).union(
        duplicate_corrections
    )
    num_docs = weighted_texts.agg(F.sum("weight")).first()[0] or 0

    def explode_terms(df: DataFrame) -> DataFrame:
        stems = F.array_distinct(F.transform("words", lambda word: _stem(word, policy)))
        return df.withColumn("words", _distinct_words(F.col("text"))).withColumn(
            "term", F.explode(F.concat("words", stems))
        )

    # Entities that occur in exactly the same texts have identical statistics, so score one representative.
    mentions = _pool_entity_mentions(entity_texts, policy, temp_dir)
    entities = (
        mentions.groupBy("entity", "pooled")
        .agg(F.count("*").alias("with_entity"), F.bit_xor("text_key").alias("texts"))
        .where(F.col("with_entity").between(policy.min_support, num_docs - 1))
        .groupBy("pooled", "with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
    )
    mentions_to_score = materialize(
        lookup(mentions, materialize(entities, temp_dir), ["entity", "pooled"]),
        temp_dir,
    )
    mentions_to_score = entity_texts.select("text", text_key()).join(
        broadcast_if_small(mentions_to_score), "text_key"
    )
    context = F.when(F.col("pooled"), _mask_identifiers(F.col("text"))).otherwise(
        F.col("text")
    )
    pair_counts = (
        explode_terms(mentions_to_score.withColumn("text", context))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("with_both"))
        .where(F.col("with_both") >= policy.min_support)
    )
    pair_counts = materialize(pair_counts.drop("entity").distinct(), temp_dir)
    term_counts = (
        _apply_bloom_filter(explode_terms(weighted_texts), pair_counts)
        .groupBy("term")
        .agg(F.sum("weight").alias("with_term"))
    )

    information_content = F.log(num_docs / F.col("with_entity"))
    mutual_information = (
        F.log(F.col("with_both") / F.col("with_term")) + information_content
    )
    return (
        lookup(pair_counts, materialize(term_counts, temp_dir), ["term"])
        .groupBy("term")
        .agg(F.max(mutual_information / information_content).alias("disclosure"))
        .where(F.col("disclosure") >= policy.max_disclosure)
    )


def _pool_entity_mentions(
    entity_texts: DataFrame, policy: DisclosurePolicy, temp_dir: str
) -> DataFrame:
    """Return distinct (`text_key`, `entity`) pairs. Rare entities are replaced by their kind and marked `pooled`."""
    mentions = materialize(
        entity_texts.select(text_key(), "entities"), temp_dir
    ).select("text_key", F.inline("entities"))
    frequent_entities = (
        mentions.groupBy("kind", "value")
        .count()
        .where(F.col("count") >= policy.min_support)
    )
    is_pooled = F.col("count").isNull()
    entity = F.concat_ws(":", "kind", F.when(~is_pooled, F.col("value")))
    mentions = lookup(
        mentions, materialize(frequent_entities, temp_dir), ["kind", "value"], "left"
    )
    return materialize(
        mentions.select(
            "text_key", entity.alias("entity"), is_pooled.alias("pooled")
        ).distinct(),
        temp_dir,
    )


def _apply_bloom_filter(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep rows whose `term` is in `terms`, plus a few false positives, using a bounded-size broadcast bitmap."""
    slot = F.pmod(F.xxhash64("term"), _BLOOM_FILTER_SLOTS).alias("slot")
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(term), 58)))")
    bitmap = terms.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    joined = df.withColumn("slot", slot).join(F.broadcast(bitmap), "slot")
    return joined.where(F.col("bits").bitwiseAND(bit) != 0).drop("slot", "bits")


def _distinct_words(text: Column) -> Column:
    raw_words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    return F.array_distinct(F.transform(raw_words, lambda word: F.lower(word)))


def _stem(word: Column, policy: DisclosurePolicy) -> Column:
    return F.concat(F.substring(word, 1, policy.stem_letters), F.lit("*"))


def _extract_entities(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct entities in `text` as structs of `kind` and lowercase `value`."""

    def to_entities(kind: str, values: Column) -> Column:
        values = F.array_distinct(F.transform(values, lambda value: F.lower(value)))
        return F.transform(
            values,
            lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")),
        )

    entity_arrays = [
        to_entities(rule.kind, rule.values(text)) for rule in IDENTIFIER_RULES
    ]
    if policy.protected_words:
        protected_words = F.lit([word.lower() for word in policy.protected_words])
        entity_arrays.append(
            to_entities(
                TERM_KIND, F.array_intersect(_distinct_words(text), protected_words)
            )
        )
    return F.concat(*entity_arrays)


def _build_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _identifier_spans(text: Column) -> Column:
    def find_rule_spans(rank: int) -> Column:
        kind = IDENTIFIER_RULES[rank].kind
        mask = F.lit(f"[{kind.upper()}]")
        return F.transform(
            IDENTIFIER_RULES[rank].spans(text),
            lambda match: _build_span(match, rank, kind, mask),
        )

    return F.concat(*map(find_rule_spans, range(len(IDENTIFIER_RULES))))


def _mask_identifiers(text: Column) -> Column:
    blank_spans = F.transform(
        F.sort_array(_identifier_spans(text)),
        lambda span: span.withField("replacement", F.lit(" ")),
    )
    return bind_once(blank_spans, lambda spans: _replace_spans(text, spans))


def _find_redaction_spans(text: Column, replacements: Column) -> Column:
    """Return the sorted spans of identifiers and terms to redact, excluding terms inside an identifier."""

    def drop_covered_terms(spans: Column) -> Column:
        def nullify_covered_term(span: Column, prev_max_end: Column) -> Column:
            return F.when(
                (span["kind"] != TERM_KIND) | (span["end"] > prev_max_end),
                span.dropFields("rank"),
            )

        return F.array_compact(
            F.zip_with(spans, _running_max_end(spans), nullify_covered_term)
        )

    matches = find_spans(
        text, _WORD_PATTERN, lambda word: replacements[F.lower(word)].isNotNull()
    )
    term_spans = F.transform(
        matches,
        lambda match: _build_span(
            match,
            len(IDENTIFIER_RULES),
            TERM_KIND,
            replacements[F.lower(match["value"])],
        ),
    )
    term_spans = F.when(replacements.isNotNull(), term_spans).otherwise(F.array())
    return bind_once(
        F.sort_array(F.concat(_identifier_spans(text), term_spans)), drop_covered_terms
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in `text`. Splits it into characters once, since each `substring` call would rescan it."""

    def apply_replacements(characters: Column) -> Column:
        def build_segment(span: Column, gap_start: Column) -> Column:
            gap_end = F.coalesce(span["start"], F.size(characters))
            gap = F.when(
                gap_end > gap_start,
                F.transform(
                    F.sequence(gap_start, gap_end - 1), lambda i: characters[i]
                ),
            )
            return F.when(
                gap_end >= gap_start, F.concat_ws("", gap, span["replacement"])
            )

        return F.concat_ws(
            "", F.zip_with(spans, _running_max_end(spans), build_segment)
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        bind_once(F.split(text, ""), apply_replacements)
    )
