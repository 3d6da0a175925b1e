"""Detect benchmark contamination in a corpus using a positional inverted index. Runs entirely in the JVM.

The index holds a posting for every word of every document. Each task writes its own segment sorted by term, so the
build needs no shuffle and frequent words cause no skew. A search starts from the postings of each phrase's rarest term,
shifts them to the phrase's start position, and intersects them with the postings of the second rarest term and then of
the rest. The long posting lists of frequent terms are therefore read only for the few remaining candidate documents.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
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

_MATCH_COLUMNS = ("phrase", *DOC_KEY_COLUMNS, "start", "length")
# Tokens are never empty, so the empty string is a safe end-of-document marker.
_END_MARKER = ""
# Join on blocks of positions, so that each probe matches few postings and nearby positions share a single probe.
_BLOCK_BITS = 5
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def hash_terms(text: str | Column) -> Column:
    """Tokenize the text and hash each word to a 64-bit term, lowercasing only A-Z. Null text gives an empty array."""
    return transform(_tokenize(text), _hash_term)


def _tokenize(text: str | Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(word) == length(word)
    lowercased = when(is_ascii, lower(word)).when(~word.rlike("[A-Z]"), word)
    return xxhash64(
        lowercased.otherwise(translate(word, ascii_uppercase, ascii_lowercase))
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized ``postings`` of a corpus: ``term``, the document key and the zero-based word ``position``.

    The index does not depend on any benchmark, so it can be reused across searches.
    """

    corpus: Corpus
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        """Index every word of ``docs``."""
        corpus = Corpus.of(docs)
        tokens = posexplode(array_append(_tokenize("text"), _END_MARKER)).alias(
            "position", "term"
        )
        postings = (
            corpus.texts()
            .select(*DOC_KEY_COLUMNS, tokens)
            .withColumn("term", _hash_term(col("term")))
        )
        constant_cols = {} if corpus.has_repeated_ids else {"variant": corpus.variant}
        segments = postings.drop(*constant_cols).sortWithinPartitions("term")
        return cls(
            corpus,
            materialize_parquet(segments, _FAST_PARQUET_OPTIONS).withColumns(
                constant_cols
            ),
        )

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each document key."""
        end_markers = self.postings.filter(col("term") == xxhash64(lit(_END_MARKER)))
        return end_markers.groupBy(*DOC_KEY_COLUMNS).agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which has a unique key ``phrase`` and an array of ``terms``.

        A match is anchored on the rarest term; every other term must be within ``slop`` words of its expected position.
        Returns ``phrase``, the document key, ``start``, ``length`` and ``exact`` (true if no term is displaced).
        """
        query_terms = self._rarest_first(phrases)
        start = (col("position") - col("offset")).alias("start")
        anchors = self.postings.join(
            prepare_lookup_table(query_terms.filter("rank = 1")), "term"
        )
        matches = materialize_parquet(
            anchors.withColumn("start", start).select(
                *_MATCH_COLUMNS, lit(True).alias("exact")
            )
        )
        for rank_filter in ("rank = 2", "rank > 2"):
            matches = materialize_parquet(
                self._intersect(matches, query_terms.filter(rank_filter), slop)
            )
        return matches

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` in the phrase and its ``rank`` by corpus frequency."""
        query_terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        term_counts = self._postings_of(query_terms).groupBy("term").count()
        rank = row_number().over(
            Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "offset")
        )
        return materialize_parquet(
            query_terms.join(term_counts, "term", "left")
            .withColumn("rank", rank)
            .drop("count")
        )

    def _postings_of(self, query_terms: DataFrame) -> DataFrame:
        return self.postings.join(
            prepare_lookup_table(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        )

    def _intersect(
        self, matches: DataFrame, query_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep the matches that also contain all of their phrase's ``query_terms``, within ``slop`` positions."""
        required_terms = query_terms.groupBy("phrase").agg(
            collect_list(struct("offset", "term")).alias("wanted")
        )
        candidates = matches.join(
            prepare_lookup_table(required_terms), "phrase", "left"
        )
        expected_pos = col("start") + col("offset")
        blocks = sequence(
            shiftright(expected_pos - slop, _BLOCK_BITS),
            shiftright(expected_pos + slop, _BLOCK_BITS),
        )
        probes = candidates.select(
            *_MATCH_COLUMNS, "exact", size("wanted").alias("n_wanted"), inline("wanted")
        )
        postings = self._postings_of(query_terms).join(
            prepare_lookup_table(matches.select("id").distinct()), "id", "left_semi"
        )
        verified_matches = (
            probes.withColumn("block", explode(blocks))
            .join(
                postings.withColumn("block", shiftright("position", _BLOCK_BITS)),
                [*DOC_KEY_COLUMNS, "term", "block"],
            )
            .filter(col("position").between(expected_pos - slop, expected_pos + slop))
            .groupBy(*_MATCH_COLUMNS, "exact", "n_wanted")
            .agg(
                size(collect_set("offset")).alias("n_near"),
                size(
                    collect_set(when(col("position") == expected_pos, col("offset")))
                ).alias("n_in_place"),
            )
            .filter("n_near = n_wanted")
            .select(
                *_MATCH_COLUMNS, expr("exact AND n_in_place = n_wanted").alias("exact")
            )
        )
        return verified_matches.unionByName(
            candidates.filter("wanted IS NULL").drop("wanted")
        )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and their hash ``phrase`` per sliding window. A shorter item yields one window."""
    items = benchmark.select("item_id", hash_terms("text").alias("terms")).filter(
        size("terms") > 0
    )
    window_starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    ngrams = transform(window_starts, lambda start: F.slice("terms", start, window))
    return items.select("item_id", explode(ngrams).alias("terms")).withColumn(
        "phrase", xxhash64("terms")
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Search the indexed documents for every window of the ``benchmark`` items (``item_id``, ``text``). Adds:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by an exact window match.
    - ``contaminated``: whether the document has any exact match.
    - ``items``: the ids of the items with an exact match, as sorted strings.
    - ``near_items``: the ids of the items with only a proximity match, with words up to ``slop`` positions off.

    Null and empty texts have no words and never match, on either side. An item with a null id counts towards ``n_hit``
    but is not listed. Duplicate items count once, and duplicate documents each get the same result.
    """
    windows = build_benchmark_windows(benchmark, window)
    matches = index.search(windows.select("phrase", "terms").distinct(), slop)
    covered_positions = explode(
        sequence("start", col("start") + col("length") - 1)
    ).alias("position")
    hits = (
        matches.filter("exact")
        .select(*DOC_KEY_COLUMNS, covered_positions)
        .groupBy(*DOC_KEY_COLUMNS)
    )
    hits = hits.agg(count_distinct("position").alias("n_hit"))
    item_lookup = prepare_lookup_table(
        windows.select("phrase", col("item_id").cast("string")).distinct()
    )
    matched_items = matches.join(item_lookup, "phrase").groupBy(*DOC_KEY_COLUMNS)
    matched_items = matched_items.agg(
        collect_set(when(col("exact"), col("item_id"))).alias("items"),
        collect_set("item_id").alias("near"),
    )
    empty_array = array().cast("array<string>")
    results = (
        index.lengths()
        .join(hits, list(DOC_KEY_COLUMNS), "left")
        .join(matched_items, list(DOC_KEY_COLUMNS), "left")
        .select(
            *DOC_KEY_COLUMNS,
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            col("n_hit").isNotNull().alias("contaminated"),
            coalesce(sort_array("items"), empty_array).alias("items"),
            coalesce(sort_array(array_except("near", "items")), empty_array).alias(
                "near_items"
            ),
        )
    )
    return index.corpus.attach(materialize_parquet(results))
