"""Information-theoretic PII sanitisation, based on Sánchez and Batet (2016). Runs entirely in the JVM.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the corpus, plus any
caller-supplied phrases. Masking them is not enough if a remaining word, such as a surname, effectively identifies the
entity. The disclosure risk of a term ``t`` for an entity ``e`` is estimated from their document frequencies:

    disclosure = PMI(e, t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

The score is 0 for an independent term, and 1 for a term that only occurs in documents containing the entity.
"""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from hourwatt.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    prepare_lookup_table,
    materialize_parquet,
)
from hourwatt.llm.tokens import WORD_PATTERN

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long character runs.
ENTITY_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KINDS = ("generalised", "removed")
SPAN_KINDS = (*ENTITY_PATTERNS, "protected", *TERM_KINDS)

_ENTITY_PREFILTER_PATTERN = "[0-9@]"
_OCTET_PATTERN = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, replacement: string, kept_from: long>>"


def sanitise(
    docs: DataFrame,
    protected: Collection[str] = (),
    generalise_from: float = 0.8,
    remove_from: float = 0.95,
    context_words: int = 10,
    min_texts: int = 2,
) -> DataFrame:
    """Mask PII entities, and the terms that disclose them, in each document that mentions the entity.

    Matches are leftmost and non-overlapping within a kind. Invalid matches are dropped: IP octets must be at most 255,
    card numbers must have 16 to 19 digits and pass the Luhn check, and phone numbers must have 8 to 15 digits. The
    ``protected`` phrases are matched case-insensitively as whole words.

    Co-occurrence is measured per document, and a disclosing term is masked in every document that contains both it and
    the entity, regardless of distance. If at least ``min_texts`` distinct texts support the score, the term is replaced
    by its class (number, name or word) at a disclosure of ``generalise_from`` or more, and removed at ``remove_from``
    or more. With less support every rare word in a text would appear to disclose the entity, so the term is only
    generalised, and only if it occurs at least once within ``context_words`` of a mention, with no other match of that
    kind in between. Adds these columns:

    - ``spans``: ``start``, exclusive ``end`` (zero-based code point offsets), ``kind`` (one of ``SPAN_KINDS``),
      ``replacement`` and ``kept_from`` (the start of the preceding unmasked text), sorted by position. Spans of
      different kinds may overlap.
    - ``sanitised_text``.

    Texts without entities, including null and empty texts, have no spans and are unchanged. Duplicate rows count as
    separate documents but not as distinct texts, and get the same result.
    """
    corpus = Corpus.of(docs)
    custom_patterns = (
        {"protected": _build_phrase_pattern(protected)} if any(protected) else {}
    )
    candidates = corpus.texts().filter(
        col("text").rlike(
            "|".join([_ENTITY_PREFILTER_PATTERN, *custom_patterns.values()])
        )
    )
    mentions = materialize_parquet(
        _extract_mentions(candidates, ENTITY_PATTERNS | custom_patterns, context_words)
    )
    context_terms = (
        mentions.select("entity", explode("context").alias("term"))
        .distinct()
        .withColumn("is_near", lit(True))
    )
    n_docs = docs.count()
    has_min_support = col("n_texts") >= min_texts
    terms = _find_candidate_terms(docs, candidates, mentions)
    disclosure = _disclosure_score(n_docs, col("n_et"))
    may_disclose = _disclosure_score(n_docs, least("n_e", "n_t")) >= generalise_from
    pairs = materialize_parquet(
        _find_co_occurrences(mentions, terms, context_terms, min_texts).filter(
            may_disclose
        )
    )
    disclosing_terms = (
        pairs.groupBy("entity", "term", "n_e", "n_t")
        .agg(F.sum("n_rows").alias("n_et"), count_distinct("content").alias("n_texts"))
        .join(context_terms, ["entity", "term"], "left")
        .filter((disclosure >= generalise_from) & (has_min_support | col("is_near")))
        .select(
            "entity",
            "term",
            ((disclosure >= remove_from) & has_min_support).alias("is_removed"),
        )
    )
    entity_spans = mentions.select(
        *DOC_KEY_COLUMNS,
        "start",
        "end",
        "kind",
        _placeholder(col("kind")).alias("replacement"),
    )
    spans = entity_spans.unionByName(
        _find_disclosing_spans(
            candidates, pairs, prepare_lookup_table(disclosing_terms)
        )
    )
    annotated = corpus.attach(materialize_parquet(_group_spans_by_document(spans)))
    annotated = annotated.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    return annotated.withColumn(
        "sanitised_text", _redact_spans(col("text"), col("spans"))
    )


def _build_phrase_pattern(phrases: Collection[str]) -> str:
    longest_first = sorted(filter(None, phrases), key=len, reverse=True)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, longest_first))})(?![\p{{L}}\p{{N}}])"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), func)[0]


def _placeholder(kind: Column) -> Column:
    return concat(lit("["), upper(kind), lit("]"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return xxhash64(lower(word))


def _find_pattern_matches(
    texts: DataFrame, patterns: Mapping[str, str], context_words: int = 0
) -> DataFrame:
    """Return one row per document key and regex match.

    Each has ``kind``, ``value``, ``start``, ``end``, optional ``context`` and ``n_rows``, the input row count.
    """

    def extract_context(before: Column, after: Column) -> Column:
        sides = (reverse(_tokenize(before)), _tokenize(after))
        return transform(
            concat(*(F.slice(side, 1, context_words) for side in sides)), _hash_term
        )

    def build_match(value: Column, index: Column) -> Column:
        before = col("gaps")[index]
        after = col("gaps")[index + 1]
        context_fields = (
            [extract_context(before, after).alias("context")] if context_words else []
        )
        return struct(
            index.alias("place"),
            value.alias("value"),
            F.length(before).alias("gap"),
            *context_fields,
        )

    extractions = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("values"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    )
    by_kind = texts.select(
        *DOC_KEY_COLUMNS, xxhash64("text").alias("content"), inline(array(*extractions))
    )
    matches = by_kind.select(
        *DOC_KEY_COLUMNS, "content", "kind", inline(transform("values", build_match))
    )
    running_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS, "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.groupBy(*matches.columns)
        .agg(count("*").alias("n_rows"))
        .withColumn("end", F.sum(col("gap") + F.length("value")).over(running_window))
        .withColumn("start", col("end") - F.length("value"))
    )


def _extract_mentions(
    texts: DataFrame, patterns: Mapping[str, str], context_words: int
) -> DataFrame:
    """Return the matches that pass validation. Entities and terms are stored only as hashes."""
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.rlike(_OCTET_PATTERN)),
        )
        .when(
            kind == "card",
            F.length(digits).between(16, 19) & call_function("luhn_check", digits),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )
    entity = xxhash64(
        kind, when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    ).alias("entity")
    valid_matches = _find_pattern_matches(texts, patterns, context_words).filter(
        is_valid
    )
    return valid_matches.select(
        *DOC_KEY_COLUMNS, "n_rows", "content", "kind", "start", "end", "context", entity
    )


def _disclosure_score(n_docs: int, n_et: Column) -> Column:
    """Compute disclosure from document counts: ``n_docs`` (all), ``n_e`` (entity), ``n_t`` (term), ``n_et`` (both)."""
    return 1 - try_divide(log(col("n_t") / n_et), log(lit(n_docs) / col("n_e")))


def _find_candidate_terms(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each distinct ``term`` per document key with a mention, and its document frequency ``n_t`` in ``docs``."""
    term = explode(array_distinct(transform(_tokenize(col("text")), _hash_term))).alias(
        "term"
    )
    matched_texts = texts.join(
        prepare_lookup_table(mentions.select(*DOC_KEY_COLUMNS).distinct()),
        list(DOC_KEY_COLUMNS),
        "left_semi",
    )
    terms = materialize_parquet(matched_texts.select(*DOC_KEY_COLUMNS, term).distinct())
    doc_freqs = docs.select(term).groupBy("term").agg(count("*").alias("n_t"))
    return materialize_parquet(
        terms.join(
            prepare_lookup_table(
                doc_freqs.join(terms.select("term").distinct(), "term")
            ),
            "term",
        )
    )


def _find_co_occurrences(
    mentions: DataFrame, terms: DataFrame, context_terms: DataFrame, min_texts: int
) -> DataFrame:
    """Return one row per ``entity``, ``term`` and document key, with document frequencies ``n_e`` and ``n_t``.

    An entity in fewer than ``min_texts`` texts can only be disclosed by its ``context_terms``, so it joins only those.
    """
    doc_columns = [*DOC_KEY_COLUMNS, "n_rows", "content"]
    entities = mentions.select("entity", *doc_columns).distinct()
    counts = entities.groupBy("entity").agg(
        F.sum("n_rows").alias("n_e"), count_distinct("content").alias("n_texts")
    )
    entities = entities.join(prepare_lookup_table(counts), "entity")
    has_min_support = col("n_texts") >= min_texts
    # Force a sort-merge join: terms grow with the corpus and compress well, so small files don't justify a broadcast.
    terms = terms.hint("merge")
    frequent_pairs = entities.filter(has_min_support).join(terms, list(DOC_KEY_COLUMNS))
    rare_pairs = (
        entities.filter(~has_min_support)
        .join(context_terms, "entity")
        .join(terms, [*DOC_KEY_COLUMNS, "term"])
    )
    columns = ["entity", "term", "n_e", "n_t", *doc_columns]
    return frequent_pairs.select(columns).union(rare_pairs.select(columns))


def _find_disclosing_spans(
    texts: DataFrame, pairs: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Return a span for every occurrence of a term that discloses an entity mentioned in the same document."""
    risky_terms = pairs.join(disclosing_terms, ["entity", "term"]).groupBy(
        *DOC_KEY_COLUMNS, "term"
    )
    risky_terms = materialize_parquet(
        risky_terms.agg(bool_or("is_removed").alias("is_removed"))
    )
    affected_texts = texts.join(
        prepare_lookup_table(risky_terms.select(*DOC_KEY_COLUMNS).distinct()),
        list(DOC_KEY_COLUMNS),
        "left_semi",
    )
    value = col("value")
    is_removed = col("is_removed")
    word_class = (
        when(value.rlike("^[0-9]+$"), "number")
        .when(value.rlike(r"^\p{Lu}"), "name")
        .otherwise("word")
    )
    words = _find_pattern_matches(affected_texts, {"word": WORD_PATTERN}).withColumn(
        "term", _hash_term(value)
    )
    return words.join(risky_terms, [*DOC_KEY_COLUMNS, "term"]).select(
        *DOC_KEY_COLUMNS,
        "start",
        "end",
        when(is_removed, "removed").otherwise("generalised").alias("kind"),
        when(is_removed, "").otherwise(_placeholder(word_class)).alias("replacement"),
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted array, dropping term spans contained in an entity span."""
    is_entity = ~col("kind").isin(*TERM_KINDS)
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        "start", desc("end"), ~is_entity, "kind"
    )
    kept_from = coalesce(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    spans = spans.withColumn("kept_from", kept_from).filter(
        is_entity | (col("end") > col("kept_from"))
    )
    span = struct("start", "end", "kind", "replacement", "kept_from")
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Apply span replacements by slicing a character array, since each ``substring`` would rescan from the start."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0)).cast("int")
            return array_join(F.slice(characters, (start + 1).cast("int"), length), "")

        outer_spans = F.filter(spans, lambda span: span["end"] > span["kept_from"])
        parts = transform(
            outer_spans,
            lambda s: concat(slice_text(s["kept_from"], s["start"]), s["replacement"]),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(spans["end"]), size(characters))
        )

    return when(size(spans) == 0, text).otherwise(
        _evaluate_once(split(text, ""), redact)
    )
