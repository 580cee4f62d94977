"""Corpus-wide deduplication of exact and near-duplicate lines.

Two lines match if their edit similarity meets a threshold. They are a candidate pair if the SimHash
signatures of their distinct words are within a small Hamming distance, or if they share a character
n-gram bucket, which also catches short lines and lines with edits in many words. The first
occurrence in each connected component is kept, ordered by document id and line number. Only
built-in Spark functions are used.

Identical lines form one node, and the signature search processes each signature once. Each node is
first verified against a few candidates. After that, only pairs still in different components are
checked, so no match is missed and no large component is expanded into all its pairs. Chance bucket
collisions are filtered out by letter counts, without reading the text.

Buckets and pairs grow faster than the corpus. Both are therefore processed in as many passes as
needed to keep each pass's shuffle files proportional to the corpus size.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from railclock.llm.columns import document_key, let
from railclock.llm.gram_buckets import shared_buckets
from railclock.llm.letter_profiles import (
    edit_distance_lower_bound,
    find_frequent_letters,
    build_letter_profiles,
)
from railclock.llm.relational import (
    HOT_KEY_ROW_THRESHOLD,
    MAX_HOT_KEYS,
    skew_aware_lookup_join,
    merge_components,
    session_settings,
    apply_bloom_filter,
    stored,
    materialize_with_cleanup,
    materialize_in_passes,
)
from railclock.llm.simhash import find_near_duplicate_pairs, simhash
from railclock.session import get_hash_join_setting

# Words are separated by spaces and any other character that is not a letter, mark or digit. For
# Latin-1 lines the same separators are listed explicitly, which makes the regex a table lookup.
SEPARATOR_PATTERN = r"[^ \p{L}\p{M}\p{N}]+"
LATIN_1_ONLY_PATTERN = r"\A[\x00-\xFF]*\z"
LATIN_1_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(256)
    if code != ord(" ") and unicodedata.category(chr(code))[0] not in "LMN"
)

# Fast path: most prose contains only this punctuation, which can be replaced without a regex.
PLAIN_PUNCTUATION = ".,"
LATIN_1_LETTERS = "".join(
    rf"\x{code:02X}"
    for code in range(256)
    if unicodedata.category(chr(code))[0] in "LMN"
)
PLAIN_TEXT_PATTERN = rf"\A[ {PLAIN_PUNCTUATION}{LATIN_1_LETTERS}]*\z"

INITIAL_CANDIDATES = 3

# Above this size, a bucket's lines are compared with its leader before any pairwise comparison.
LARGE_BUCKET_THRESHOLD = 16

# A bucket pass processes as many members as there are lines, and a pair pass as many characters
# as the corpus has. These are the minimum pass sizes: anything smaller is not worth its own job.
MEMBERS_PER_PASS = 1_000_000
CHARACTERS_PER_PASS = 100_000_000

# Roughly this many bucket members without profiles take the space of one with a profile.
BARE_MEMBERS = 8

# The normalised lines stay on disk until all pairs are verified.
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Line matching thresholds. Edit similarity is ``1 - edit distance / longer line length``.

    Lines within ``max_distance`` SimHash bits are compared even if they share no n-gram bucket.
    """

    max_distance: int = 3
    min_similarity: Fraction | float = 0.9


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in ``removed_lines``.

    Lines are split on line feeds and numbered from 0. They are compared by their lowercased words,
    ignoring punctuation. Lines with no words are always kept. A null text stays null, and a text
    with every line removed becomes empty. Rows with a null id rank last, and rows with the same
    id and text are deduplicated to one row. Empty input returns no rows. Other columns pass
    through, except that an existing ``removed_lines`` is replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("document"), "text")
    with session_settings(spark, get_hash_join_setting(spark) | ZSTD_COMPRESSION_CONF):
        removals = materialize_with_cleanup(
            spark, lambda: _find_lines_to_remove(texts, config)
        )
    records = docs.drop("removed_lines")
    rows = records.select(document_key().alias("document"), struct("*").alias("record"))
    joined = rows.dropDuplicates(["document"]).join(removals, "document", "left")

    def join_retained_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    text = col("record.text")
    deduped_text = when(col("removed_lines").isNull(), text).otherwise(
        let(_split_lines(text), join_retained_lines)
    )
    return joined.select(
        col("record").withField("text", deduped_text).alias("record"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    ).select("record.*", "removed_lines")


def tokenize_line(line: Column) -> Column:
    """Split a line into lowercase words, dropping punctuation."""
    plain_text = lower(line)
    for mark in PLAIN_PUNCTUATION:
        plain_text = replace(plain_text, lit(mark), lit(" "))
    latin_1_text = regexp_replace(lower(line), f"[{LATIN_1_SEPARATORS}]", " ")
    unicode_text = regexp_replace(lower(line), SEPARATOR_PATTERN, " ")
    fast_path = when(line.rlike(PLAIN_TEXT_PATTERN), plain_text).when(
        line.rlike(LATIN_1_ONLY_PATTERN), latin_1_text
    )
    return array_remove(split(fast_path.otherwise(unicode_text), " "), "")


def compute_line_signatures(occurrences: DataFrame) -> DataFrame:
    """Return the ``place``, ``digest`` and SimHash ``signature`` of each line occurrence.

    Lines are treated as identical if their digest and signature (128 bits in total) both match.
    """
    features = array_distinct(split("content", " ")).alias("features")
    with_features = occurrences.select(
        "document.*", "number", "node", "digest", features
    )
    signatures = simhash(with_features, with_features.drop("features").columns)
    document = struct(*occurrences.select("document.*").columns).alias("document")
    return signatures.select(
        struct(document, "number", "node").alias("place"), "digest", "signature"
    )


def similar_pairs(
    pairs: DataFrame, contents: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the (``left``, ``right``) node pairs whose lines meet the similarity threshold.

    ``contents`` has the columns ``node``, ``shared_by`` (approximate pair count) and ``content``.
    """
    enriched = pairs
    for side, other_side in (("right", "left"), ("left", "right")):
        lookup = apply_bloom_filter(
            contents.toDF(side, "shared_by", f"{side}_content"), pairs, side
        )
        enriched = skew_aware_lookup_join(
            enriched, lookup, side, "shared_by", spread_by=other_side
        ).drop("shared_by")
    max_edit_ratio = 1 - Fraction(str(config.min_similarity))
    max_length = "bigint(greatest(length(left_content), length(right_content)))"
    max_edits = F.expr(
        f"int({max_length} * {max_edit_ratio.numerator} div {max_edit_ratio.denominator})"
    )

    def is_similar(words: Column) -> Column:
        is_definite_match = _edit_distance_upper_bound(words[0], words[1]) <= max_edits
        return is_definite_match | _within_edit_distance(words[0], words[1], max_edits)

    pair_words = array(split("left_content", " "), split("right_content", " "))
    is_candidate = _passes_pigeonhole_filter(
        col("left_content"), col("right_content"), max_edits
    )
    return enriched.filter(is_candidate & let(pair_words, is_similar)).select(
        *pairs.columns
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_lines_to_remove(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return ``removed_lines`` for each ``document`` that has lines to remove."""
    # Bucketing needs the most disk space, so it runs before anything else is materialized.
    buckets = materialize_in_passes(
        texts.sparkSession, _iter_line_buckets(texts, config)
    )
    node_columns = {"node": monotonically_increasing_id(), "length": length("content")}
    occurrences = stored(_extract_normalised_lines(texts).withColumns(node_columns))
    first_occurrence = F.min("place").alias("place")
    distinct_lines = (
        compute_line_signatures(occurrences)
        .groupBy("digest", "signature")
        .agg(first_occurrence)
    )
    lines = stored(distinct_lines.withColumn("node", col("place.node")))

    components = _assign_components(lines, buckets, occurrences, config)
    retained = components.groupBy("component").agg(first_occurrence).select("place.*")
    duplicates = occurrences.join(retained, ["document", "number"], "left_anti")
    line_numbers = sort_array(collect_set("number")).alias("removed_lines")
    return duplicates.groupBy("document").agg(line_numbers)


def _extract_normalised_lines(texts: DataFrame) -> DataFrame:
    """Return ``document``, ``number``, ``digest`` and normalised ``content`` of lines with words."""
    lines = texts.select(
        "document", posexplode(_split_lines(col("text"))).alias("number", "line")
    )
    tokenized = lines.withColumn("words", explode(array(tokenize_line(col("line")))))
    content_columns = xxhash64("words").alias("digest"), array_join("words", " ").alias(
        "content"
    )
    return tokenized.filter(size("words") > 0).select(
        "document", "number", *content_columns
    )


def _iter_line_buckets(
    texts: DataFrame, config: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """Yield, per pass, the ``digest``, ``length`` and shared n-gram ``buckets`` of lines with any."""
    contents = _extract_normalised_lines(texts).select("digest", "content")
    members = shared_buckets(contents, Fraction(str(config.min_similarity)))
    member_count, line_count = members.agg(
        count("*"), approx_count_distinct("digest")
    ).first()
    for pass_filter in _member_pass_filters(
        "digest", member_count // BARE_MEMBERS, line_count
    ):
        by_line = (
            members.filter(pass_filter)
            .repartition("digest")
            .groupBy("digest", "length")
        )
        yield by_line.agg(collect_list("bucket").alias("buckets"))


def _assign_components(
    lines: DataFrame,
    buckets: DataFrame,
    occurrences: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Label each distinct line with its connected ``component``."""
    spark = lines.sparkSession
    leaders = stored(
        lines.groupBy("signature").agg(
            F.expr("min(node) leader"), F.expr("count(*) variants")
        )
    )
    near_pairs = stored(find_near_duplicate_pairs(leaders, config.max_distance))
    shared_signatures = leaders.filter("variants > 1")
    line_profiles = stored(_build_line_profiles(lines, buckets, occurrences))

    distance_window = Window.partitionBy("high").orderBy(
        F.expr("bit_count(low ^ high)"), "low"
    )
    nearest_pairs = near_pairs.withColumn(
        "rank", row_number().over(distance_window)
    ).filter(f"rank <= {INITIAL_CANDIDATES}")
    leader_pairs = _join_pair_sides(
        nearest_pairs, leaders.select("signature", "leader")
    )
    variant_pairs = skew_aware_lookup_join(
        lines, shared_signatures, "signature", "variants", spread_by="node"
    ).filter("node != leader")
    initial_pairs = stored(
        materialize_in_passes(spark, _iter_leader_pairs(line_profiles, config))
        .unionByName(
            leader_pairs.selectExpr(*_ordered_pair_exprs("low_leader", "high_leader"))
        )
        .unionByName(variant_pairs.selectExpr(*_ordered_pair_exprs("leader", "node")))
        .distinct()
    )
    singletons = lines.drop("digest").withColumn("component", col("node"))
    edges = materialize_in_passes(
        spark, _verify_pairs(initial_pairs, occurrences, config)
    )
    components = stored(merge_components(singletons, edges))

    def find_unverified_pairs() -> DataFrame:
        signature_pairs = near_pairs.unionByName(
            shared_signatures.selectExpr("signature AS low", "signature AS high")
        )
        by_signature = _find_unconnected_pairs(signature_pairs, components).selectExpr(
            *_ordered_pair_exprs("left", "right"),
            *_ordered_pair_exprs("low_component", "high_component", "low", "high"),
        )
        by_bucket = materialize_in_passes(
            spark, _iter_cross_component_pairs(line_profiles, components, config)
        )
        pairs = by_signature.unionByName(by_bucket).dropDuplicates(["left", "right"])
        return pairs.join(initial_pairs, ["left", "right"], "left_anti")

    new_edges = materialize_in_passes(
        spark,
        _verify_pairs(
            materialize_with_cleanup(spark, find_unverified_pairs), occurrences, config
        ),
    )
    return merge_components(
        components, new_edges.selectExpr("low AS left", "high AS right")
    )


def _build_line_profiles(
    lines: DataFrame, buckets: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return ``node``, ``length``, ``buckets`` and letter ``profile`` for each bucketed line."""
    nodes = lines.select("digest", "node")
    contents = apply_bloom_filter(
        occurrences, nodes.join(buckets, "digest", "left_semi"), "node"
    )
    profiles = build_letter_profiles(
        contents, "digest", find_frequent_letters(occurrences)
    )
    return nodes.join(buckets, "digest").join(profiles, "digest").drop("digest")


def _iter_large_buckets(line_profiles: DataFrame) -> Iterator[DataFrame]:
    """Yield, per pass, each large ``bucket`` with its size (``uses``) and leader ``node``."""
    agg_exprs = ("min(node) node", "count(*) uses")
    member_count = _collect_sum(line_profiles, "size(buckets)")
    for pass_filter in _member_pass_filters(
        "bucket", member_count // BARE_MEMBERS, line_profiles.count()
    ):
        sizes = (
            _explode_buckets(line_profiles)
            .filter(pass_filter)
            .groupBy("bucket")
            .agg(*map(F.expr, agg_exprs))
        )
        yield sizes.filter(col("uses") > LARGE_BUCKET_THRESHOLD)


def _iter_leader_pairs(
    line_profiles: DataFrame, config: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """Yield, per pass, candidate pairs between each large bucket's leader and its members."""
    line = struct("node", "length", "profile")
    members = _explode_buckets(line_profiles)
    large_buckets = materialize_in_passes(
        line_profiles.sparkSession, _iter_large_buckets(line_profiles)
    )
    leader_profiles = apply_bloom_filter(line_profiles, large_buckets, "node").join(
        large_buckets, "node"
    )
    leaders = stored(leader_profiles.select("bucket", "uses", line.alias("one")))
    for pass_filter in _member_pass_filters(
        "bucket", _collect_sum(large_buckets, "uses"), line_profiles.count()
    ):
        lookup = leaders.filter(pass_filter)
        rows = members.filter(pass_filter)
        filtered_members = apply_bloom_filter(
            rows.select("bucket", line.alias("other")), lookup, "bucket"
        )
        with_leader = skew_aware_lookup_join(
            filtered_members, lookup, "bucket", "uses", spread_by="other"
        )
        candidates = with_leader.filter(
            F.expr("one.node != other.node") & _is_candidate_pair(config)
        )
        yield candidates.selectExpr(
            *_ordered_pair_exprs("one.node", "other.node")
        ).distinct()


def _iter_cross_component_pairs(
    line_profiles: DataFrame, components: DataFrame, config: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """Yield, per pass, all candidate pairs that share a bucket but are in different components.

    The join condition rejects all other pairs, so they are never shuffled or stored. A bucket's
    largest component above ``LARGE_BUCKET_THRESHOLD`` appears on only one side of the self-join,
    so its members are never paired with each other.
    """
    non_roots = components.filter("component != node").select("node", "component")
    non_root_members = _explode_buckets(
        apply_bloom_filter(line_profiles, non_roots, "node").join(non_roots, "node")
    )
    large_components = (
        non_root_members.groupBy("bucket", "component")
        .count()
        .filter(col("count") > LARGE_BUCKET_THRESHOLD)
    )
    largest = large_components.groupBy("bucket").agg(
        F.expr("max_by(component, count) largest"), F.expr("sum(count) uses")
    )
    with_largest = skew_aware_lookup_join(
        non_root_members, stored(largest), "bucket", "uses", spread_by="node"
    )
    largest_by_node = with_largest.filter("component = largest").groupBy("node")
    labelled_lines = stored(
        line_profiles.join(non_roots, "node", "left")
        .join(
            largest_by_node.agg(collect_list("bucket").alias("settled")), "node", "left"
        )
        .withColumn("component", coalesce("component", "node"))
    )
    in_largest = F.expr("array_contains(settled, bucket) IS TRUE")
    members = _explode_buckets(labelled_lines).withColumn("in_largest", in_largest)
    join_condition = (
        F.expr("one.bucket = other.bucket")
        & F.expr("one.component != other.component")
        & F.expr("other.in_largest OR one.component < other.component")
        & _is_candidate_pair(config)
    )
    node_exprs = _ordered_pair_exprs("one.node", "other.node")
    component_exprs = _ordered_pair_exprs(
        "one.component", "other.component", "low", "high"
    )
    for pass_filter in _member_pass_filters(
        "bucket", _collect_sum(labelled_lines, "size(buckets)"), labelled_lines.count()
    ):
        rows = members.filter(pass_filter)
        candidates = (
            rows.filter("NOT in_largest")
            .alias("one")
            .join(rows.alias("other"), join_condition)
        )
        yield candidates.selectExpr(*node_exprs, *component_exprs).distinct()


def _verify_pairs(
    pairs: DataFrame, occurrences: DataFrame, config: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """Yield, per pass, the pairs whose lines meet the similarity threshold."""
    endpoints = pairs.select(explode(array("left", "right")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("shared_by"))
    node_stats = stored(degrees.join(occurrences.select("node", "length"), "node"))
    total_chars = _collect_sum(node_stats, "shared_by * length")
    if not total_chars:
        yield pairs
        return
    hot_keys = node_stats.filter(col("shared_by") > HOT_KEY_ROW_THRESHOLD).orderBy(
        desc("shared_by")
    )
    with_hot_keys = occurrences.join(
        broadcast(hot_keys.limit(MAX_HOT_KEYS)), "node", "left"
    )
    contents = with_hot_keys.select("node", "shared_by", "content")
    chars_per_pass = max(_collect_sum(occurrences, "length"), CHARACTERS_PER_PASS)
    for pass_filter in _build_pass_filters(
        xxhash64("left", lit("pass")), total_chars, chars_per_pass
    ):
        yield similar_pairs(pairs.filter(pass_filter), contents, config)


def _explode_buckets(lines: DataFrame) -> DataFrame:
    return lines.withColumn("bucket", explode("buckets")).drop("buckets")


def _collect_sum(rows: DataFrame, expr: str) -> int:
    return rows.selectExpr(f"sum({expr})").first()[0] or 0


def _member_pass_filters(key: str, member_count: int, line_count: int) -> list[Column]:
    return _build_pass_filters(
        col(key), member_count, max(line_count, MEMBERS_PER_PASS)
    )


def _build_pass_filters(key: Column, total_size: int, pass_size: int) -> list[Column]:
    """Return filters that partition rows by ``key`` into enough passes for ``total_size``."""
    pass_count = total_size // pass_size + 1
    return [pmod(key, pass_count) == index for index in range(pass_count)]


def _is_candidate_pair(config: LineSimilarityConfig) -> Column:
    """Check whether the lengths and profiles of lines ``one`` and ``other`` allow a match."""
    max_edit_ratio = 1 - Fraction(str(config.min_similarity))
    scaled_limit = (
        F.expr("bigint(greatest(one.length, other.length))") * max_edit_ratio.numerator
    )
    length_diff = F.expr("bigint(abs(one.length - other.length))")
    min_edits = edit_distance_lower_bound("one.profile", "other.profile")
    return (length_diff * max_edit_ratio.denominator <= scaled_limit) & (
        min_edits * max_edit_ratio.denominator <= scaled_limit
    )


def _ordered_pair_exprs(
    left: str, right: str, low_alias: str = "left", high_alias: str = "right"
) -> tuple[str, str]:
    return (
        f"least({left}, {right}) AS {low_alias}",
        f"greatest({left}, {right}) AS {high_alias}",
    )


def _join_pair_sides(pairs: DataFrame, by_signature: DataFrame) -> DataFrame:
    """Join ``by_signature`` on both ``low`` and ``high``, prefixing its columns with the side."""
    for side in ("low", "high"):
        names = [
            side if name == "signature" else f"{side}_{name}"
            for name in by_signature.columns
        ]
        pairs = pairs.join(by_signature.toDF(*names), side)
    return pairs


def _find_unconnected_pairs(
    signature_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Expand signature pairs into pairs of lines that are in different components."""
    signature_components = components.select("signature", "component").distinct()
    unconnected = _join_pair_sides(signature_pairs, signature_components).filter(
        "low_component < high_component OR low_component > high_component AND low != high"
    )
    for side, node_col in (("low", "left"), ("high", "right")):
        join_keys = [side, f"{side}_component"]
        unconnected = unconnected.join(
            components.select("signature", "component", "node").toDF(
                *join_keys, node_col
            ),
            join_keys,
        )
    return unconnected.drop("low", "high")


def _passes_pigeonhole_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Apply a cheap prefilter that accepts all pairs within ``max_edits`` and few unrelated ones.

    ``left`` is split into more segments than there are edits. Some segment n (zero-based) then has
    no edits and n edits before it, so it occurs in ``right`` within n characters of the same offset.
    """
    width = greatest(try_divide(length(left), max_edits + 1).cast("int"), lit(1))
    segments = regexp_extract_all(left, concat(lit("(?s).{"), width, lit("}")), 0)
    # Byte offsets avoid scanning the preceding text. Widen the window for multi-byte characters.
    window_size = width + octet_length(right) - length(right)
    fields = {
        "pieces": segments,
        "width": width,
        "reach": window_size,
        "bytes": right.cast("binary"),
    }

    def any_segment_matches(params: Column) -> Column:
        def segment_matches(n: Column) -> Column:
            window = substr(
                params["bytes"], n * (params["width"] - 1) + 1, 2 * n + params["reach"]
            )
            return window.cast("string").contains(params["pieces"][n])

        return exists(sequence(lit(0), greatest(max_edits, lit(0))), segment_matches)

    params_struct = struct(*(field.alias(name) for name, field in fields.items()))
    return when(
        length(left) > max_edits, let(params_struct, any_segment_matches)
    ).otherwise(True)


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return a linear-time upper bound on the edit distance, which is quadratic to compute."""

    def word_distance(left_word: Column, right_word: Column) -> Column:
        unmatched_cost = length(coalesce(left_word, right_word)) + 1
        distance = coalesce(levenshtein(left_word, right_word), unmatched_cost)
        return when(left_word == right_word, 0).otherwise(distance)

    return aggregate(
        zip_with(left, right, word_distance), lit(0), lambda acc, x: acc + x
    )


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check the exact edit distance, skipping common prefix and suffix words (they need no edits)."""

    def common_prefix_length(left_words: Column, right_words: Column) -> Column:
        matches = zip_with(left_words, right_words, lambda x, y: x.eqNullSafe(y))
        return array_position(array_append(matches, False), False).cast("int") - 1

    def trimmed_within_limit(affix_lengths: Column) -> Column:
        trim_count = least(affix_lengths[0] + affix_lengths[1], size(left), size(right))
        trimmed = (
            F.slice(words, affix_lengths[0] + 1, size(words) - trim_count)
            for words in (left, right)
        )
        texts = (
            array_join(array_append(trimmed_words, ""), " ")
            for trimmed_words in trimmed
        )
        # levenshtein returns -1 when the distance exceeds the threshold.
        return call_function("levenshtein", *texts, max_edits) >= 0

    return let(
        array(
            common_prefix_length(left, right),
            common_prefix_length(reverse(left), reverse(right)),
        ),
        trimmed_within_limit,
    )
