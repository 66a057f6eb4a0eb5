"""Detect and redact personal data using only Spark SQL functions.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking these is not
enough if another term reveals one, such as a name that always appears next to an address. Following Sánchez and Batet (2016),
a term's *disclosure* of an entity is their pointwise mutual information divided by the entity's information content,
both estimated from the corpus. A term that reaches the disclosure threshold is generalised to its prefix if the prefix
scores below the threshold, and removed otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.corpus import (
    broadcast_if_small,
    distinct_documents,
    let,
    text_or_empty,
    filter_and_enrich,
)
from wireloom.operators.joins import join_lookup
from wireloom.workspace import ScratchSpace, materialize

TERM = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_LETTER_PATTERN = r"[\p{L}\p{M}]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_terms = F.transform(F.reverse(F.split(_extract_digits(value), "")), luhn_term)
    has_valid_checksum = (
        F.aggregate(luhn_terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(12, 19) & has_valid_checksum


@dataclass(frozen=True)
class _EntityRecogniser:
    """Detection rules for one entity kind.

    ``clue`` is a substring used to prefilter texts, ``pattern`` finds candidate matches, and ``genuine`` validates them.
    """

    name: str
    clue: str
    pattern: str
    genuine: Callable[[Column], Column]
    canonical: Callable[[Column], Column] = F.lower


# The look-behinds and possessive quantifiers do not affect the matches. They keep matching linear and avoid stack overflows.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_RECOGNISERS = (
    _EntityRecogniser("email", "@", _EMAIL_PATTERN, lambda value: F.lit(True)),
    _EntityRecogniser(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    _EntityRecogniser(
        "card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
    ),
    _EntityRecogniser(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)
ENTITY_KINDS = tuple(recogniser.name for recogniser in _RECOGNISERS)


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising terms that reveal a protected entity.

    A term is redacted if its disclosure score is at least ``max_disclosure``, where 1 means full disclosure.

    A term and an entity co-occur if a document contains both, at any distance. A single text cannot distinguish a name
    from other rare words, so a pair found in only one text must also be within ``context_chars`` of each other.
    A term that appears only near an entity therefore fully discloses it, even if it appears once. To ignore such pairs
    as chance, raise ``min_texts``, the number of distinct texts that must contain the pair. A term is generalised to
    its first ``stem_chars`` characters.
    """

    max_disclosure: float = 0.95
    context_chars: int = 64
    min_texts: int = 1
    stem_chars: int = 3


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER_PATTERN}+"), 0)
    )


def _extract_matches(
    kind: str,
    pattern: Column,
    is_valid: Callable[[Column], Column],
    context_chars: int = 0,
) -> Column:
    """Return the matches in ``text`` in order, or null if none is valid.

    Each match's ``step`` is the distance from the end of the previous match to its own end.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def rebuild_text(start: Column, count: Column) -> Column:
            """Concatenate ``count`` gaps from index ``start``, each followed by its match."""
            slices = (F.slice(parts, start + 1, count) for parts in (gaps, values))
            return F.array_join(
                F.zip_with(*slices, lambda gap, value: F.concat_ws("", gap, value)), ""
            )

        def build_match(value: Column, rank: Column) -> Column:
            # Read one extra character on each side to detect whether the outermost word is truncated.
            width = F.lit(context_chars + 1)
            n_preceding = F.least(rank, width)
            before = F.right(
                F.concat(
                    F.lit(" "),
                    rebuild_text(rank - n_preceding, n_preceding),
                    gaps[rank],
                ),
                width,
            )
            after = F.left(F.concat(rebuild_text(rank + 1, width), F.lit(" ")), width)
            context = F.regexp_replace(
                F.concat_ws(" ", before, after),
                rf"^{_LETTER_PATTERN}+|{_LETTER_PATTERN}+\z",
                "",
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                rank.alias("rank"),
                (F.length(gaps[rank]) + F.length(value)).alias("step"),
                F.when(
                    is_valid(value),
                    F.struct(value.alias("value"), context.alias("context")),
                ).alias("found"),
            )

        return F.transform(values, build_match)

    def build_if_any_valid(values: Column) -> Column:
        matches = let(
            F.split("text", pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.exists(values, lambda value: is_valid(value)), matches)

    return let(F.regexp_extract_all("text", pattern, 0), build_if_any_valid)


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return the valid matches with their ``value``, ``context``, and ``start`` and ``end`` offsets."""
    end = F.sum("step").over(Window.partitionBy("doc_id", "kind").orderBy("rank"))
    valid_matches = (
        matches.withColumn("end", end)
        .filter(F.col("found").isNotNull())
        .select("*", "found.*")
    )
    return valid_matches.withColumn("start", F.col("end") - F.length("value")).drop(
        "rank", "step", "found"
    )


def find_entity_mentions(
    texts: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return one row per mention of a protected ``entity``. Matches are leftmost and do not overlap within a kind."""
    matches_per_kind = [
        F.when(
            F.col("text").contains(recogniser.clue),
            _extract_matches(
                recogniser.name,
                F.lit(recogniser.pattern),
                recogniser.genuine,
                config.context_chars,
            ),
        )
        for recogniser in _RECOGNISERS
    ]
    matches = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.array(*matches_per_kind).alias("per_kind"),
    )
    matches = matches.select(
        "doc_id", "text_key", F.explode("per_kind").alias("matches")
    )
    canonical = F.coalesce(
        *(
            F.when(F.col("kind") == r.name, r.canonical(F.col("value")))
            for r in _RECOGNISERS
        )
    )
    mentions = _locate_matches(
        matches.select("doc_id", "text_key", F.inline("matches"))
    )
    return mentions.withColumn("entity", F.concat_ws(":", "kind", canonical))


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Return the document frequency ``n_term`` of each ``term``, a lower-cased run of letters."""
    doc_terms = texts.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    return doc_terms.groupBy("term").agg(F.count("*").alias("n_term"))


def _disclosure_score(probability_given_term: Column, n_docs: int) -> Column:
    information_content = F.log(n_docs / F.col("n_entity"))
    return F.try_divide(
        information_content + F.log(F.least(probability_given_term, F.lit(1.0))),
        information_content,
    )


def _entity_term_pairs(
    texts: DataFrame,
    doc_entities: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    config: DisclosureConfig,
) -> DataFrame:
    """Pair each ``entity`` in a document with each ``term`` in it that also occurs in another document.

    ``free`` marks terms that occur outside an e-mail address. Terms too frequent to reach the disclosure threshold,
    even if they occurred in every document containing the entity, are filtered out.
    """
    entity_docs = texts.join(
        broadcast_if_small(doc_entities.select("doc_id").distinct()), "doc_id", "semi"
    )
    emails = F.array_join(F.regexp_extract_all("text", F.lit(_EMAIL_PATTERN), 0), " ")
    parts = F.create_map(
        F.lit(True), F.regexp_replace("text", _EMAIL_PATTERN, " "), F.lit(False), emails
    )
    terms = entity_docs.select("doc_id", F.explode(parts).alias("free", "part"))
    terms = terms.select(
        "doc_id", "free", F.explode(_extract_terms(F.col("part"))).alias("term")
    )
    pairs = join_lookup(terms, doc_freqs.filter(F.col("n_term") > 1), ["term"]).join(
        doc_entities, "doc_id"
    )
    return pairs.filter(
        _disclosure_score(F.col("n_entity") / F.col("n_term"), n_docs)
        >= config.max_disclosure
    )


def find_revealing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    config: DisclosureConfig = DisclosureConfig(),
) -> DataFrame:
    """Return each ``term`` that reaches the threshold for any entity, with its maximum ``disclosure`` and ``replacement``."""
    stem = F.left("term", F.lit(config.stem_chars))
    # A stem's most frequent term gives a lower bound on the stem's frequency, which errs towards removal.
    stem_freqs = doc_freqs.groupBy(stem.alias("stem")).agg(
        F.max("n_term").alias("n_stem")
    )
    doc_entities = mentions.select("doc_id", "text_key", "entity").distinct()
    entity_stats = doc_entities.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        (F.min("text_key") != F.max("text_key")).alias("recurs"),
    )
    # Duplicate texts have identical contexts, so contexts alone give a pair's full count unless term and entity both recur.
    context_pairs = mentions.select(
        *doc_entities.columns, F.explode(_extract_terms(F.col("context"))).alias("term")
    )
    recurring_entities = join_lookup(
        doc_entities, entity_stats.filter("recurs"), ["entity"]
    )
    doc_pairs = _entity_term_pairs(
        texts, recurring_entities, doc_freqs, n_docs, config
    ).select(*context_pairs.columns, "free")
    flag_aggs = [F.max(name).alias(name) for name in ("near", "free")]
    cooccurrences = (
        context_pairs.withColumns({"near": F.lit(True), "free": F.lit(True)})
        .unionByName(doc_pairs.withColumn("near", F.lit(False)))
        .groupBy(*context_pairs.columns)
        .agg(*flag_aggs)
        .groupBy("entity", "term")
        .agg(
            F.count("*").alias("n_both"),
            F.count_distinct("text_key").alias("n_texts"),
            *flag_aggs,
        )
        .filter(
            (F.col("n_texts") >= config.min_texts)
            & ((F.col("n_texts") > 1) | F.col("near"))
        )
    )
    pair_stats = join_lookup(cooccurrences, entity_stats, ["entity"]).join(
        doc_freqs, "term"
    )
    # Terms that occur only inside e-mail addresses are already masked with those addresses.
    pair_stats = pair_stats.filter(F.col("free") | (F.col("n_term") > F.col("n_both")))
    risky_pairs = pair_stats.withColumn(
        "disclosure", _disclosure_score(F.col("n_both") / F.col("n_term"), n_docs)
    )
    risky_pairs = risky_pairs.filter(
        F.col("disclosure") >= config.max_disclosure
    ).withColumn("stem", stem)
    stem_is_safe = (
        F.max(_disclosure_score(F.col("n_entity") / F.col("n_stem"), n_docs))
        < config.max_disclosure
    )
    generalised = F.when(
        stem_is_safe & (F.col("stem") != F.col("term")), F.concat("stem", F.lit("…"))
    )
    return (
        join_lookup(risky_pairs, stem_freqs, ["stem"])
        .groupBy("term", "stem")
        .agg(
            F.max("disclosure").alias("disclosure"),
            generalised.otherwise(REDACTION_PLACEHOLDER).alias("replacement"),
        )
        .drop("stem")
    )


def _find_term_mentions(
    texts: DataFrame, revealing_terms: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Locate each occurrence of a revealing term, rescanning each text only for the terms it is known to contain."""
    revealing_terms = broadcast_if_small(revealing_terms.select("term", "replacement"))
    doc_terms = texts.select(
        "doc_id", F.explode(_extract_terms(F.col("text"))).alias("term")
    ).join(revealing_terms, "term", "semi")
    alternations = scratch.keep(
        doc_terms.groupBy("doc_id").agg(
            F.array_join(F.collect_list("term"), "|").alias("choices")
        )
    )
    pattern = F.concat(
        F.lit(f"(?iu)(?<!{_LETTER_PATTERN})(?:"),
        "choices",
        F.lit(f")(?!{_LETTER_PATTERN})"),
    )
    matched_docs = texts.join(
        broadcast_if_small(alternations.select("doc_id")), "doc_id", "semi"
    ).join(alternations, "doc_id")
    mentions = _locate_matches(
        matched_docs.select(
            "doc_id",
            F.inline(_extract_matches(TERM, pattern, lambda value: F.lit(True))),
        )
    )
    return mentions.join(
        revealing_terms, F.lower("value") == F.col("term"), "left"
    ).fillna({"replacement": REDACTION_PLACEHOLDER})


def find_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``spans`` of ``kind``, ``start``, ``end`` and ``replacement``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind in ENTITY_KINDS order, with
    TERM last. Spans of different kinds may overlap, but a term inside an entity is omitted. Revealing terms are
    reported in every document, including those that do not contain their entity.

    Null or empty texts have no spans, and long texts are not truncated. Null and duplicate ids are handled by
    :func:`distinct_documents`, and other columns are ignored.
    """
    texts = distinct_documents(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty()
    )
    columns = ["doc_id", "kind", "start", "end", "replacement"]
    with ScratchSpace(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.keep(find_entity_mentions(texts, config))
        doc_freqs = scratch.keep(document_frequencies(texts))
        revealing_terms = scratch.keep(
            find_revealing_terms(texts, mentions, doc_freqs, texts.count(), config)
        )
        entity_spans = mentions.withColumn(
            "replacement", F.format_string("[%s]", F.upper("kind"))
        ).select(*columns)
        all_spans = entity_spans.union(
            _find_term_mentions(texts, revealing_terms, scratch).select(*columns)
        )
        all_spans = all_spans.withColumn(
            "order", F.array_position(F.lit([*ENTITY_KINDS, TERM]), F.col("kind"))
        )
        preceding_rows = (
            Window.partitionBy("doc_id")
            .orderBy("start", "order")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_nested_term = (F.col("kind") == TERM) & (
            F.col("end") <= F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
        )
        sortable_span = F.struct("start", "order", F.struct(*columns[1:]).alias("span"))
        spans_by_doc = (
            all_spans.withColumn("hidden", is_nested_term)
            .filter(~F.col("hidden"))
            .groupBy("doc_id")
        )
        spans = materialize(
            spans_by_doc.agg(
                F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
            ),
            "personal-data",
        )
    return (
        texts.select("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. An overlapping span adds its replacement only if it ends after all earlier spans."""

    def mask(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0)).cast("int")
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), length), ""
            )

        def make_state(output: Column, offset: Column) -> Column:
            return F.struct(output.alias("text"), offset.alias("reach"))

        def apply_span(acc: Column, span: Column) -> Column:
            output = F.concat(
                acc["text"], substring(acc["reach"], span["start"]), span["replacement"]
            )
            return F.when(
                span["end"] > acc["reach"], make_state(output, span["end"])
            ).otherwise(acc)

        def finish(acc: Column) -> Column:
            return F.concat(
                acc["text"], substring(acc["reach"], F.array_size(characters))
            )

        return F.aggregate(
            spans, make_state(F.lit(""), F.lit(0).cast("bigint")), apply_span, finish
        )

    return F.when(F.array_size(spans) > 0, let(F.split(text, ""), mask)).otherwise(text)


def redact_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact every span detected by :func:`find_personal_data` from each document's ``text``.

    Adds or replaces ``spans``, which refer to the original text. A null text stays null; other columns pass through.
    """
    docs = distinct_documents(docs)
    return filter_and_enrich(
        docs,
        find_personal_data(docs, config),
        lambda annotations: {
            "text": _redact_spans(F.col("text"), annotations["spans"]),
            "spans": annotations["spans"],
        },
    )
